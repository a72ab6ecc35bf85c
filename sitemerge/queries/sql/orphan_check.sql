-- The values of each link column, and those that name no row.
WITH links AS (
    SELECT 'patient' AS table_name, site, 'patient_id' AS column_name, patient_id AS id FROM all_patient
    UNION ALL SELECT 'person_detail', site, 'person_id', person_id FROM (SELECT DISTINCT * FROM person_detail)
    UNION ALL SELECT 'staff', site, 'person_id', person_id FROM (SELECT DISTINCT * FROM staff)
    UNION ALL SELECT 'visit', site, link, value FROM all_visit UNPIVOT (value FOR link IN (patient_id, location_id))
    UNION ALL SELECT 'encounter', site, link, value FROM all_encounter
        UNPIVOT (value FOR link IN (patient_id, location_id, visit_id))
    UNION ALL SELECT 'patient_appointment', site, link, value FROM all_patient_appointment
        UNPIVOT (value FOR link IN (provider_id, patient_id, location_id, related_appointment_id))
    UNION ALL SELECT 'clinical_order', site, link, value FROM all_clinical_order
        UNPIVOT (value FOR link IN (orderer, encounter_id, patient_id, order_group_id, previous_order_id))
    UNION ALL SELECT 'obs', site, link, value FROM all_obs
        UNPIVOT (value FOR link IN (person_id, encounter_id, order_id, location_id, obs_group_id, previous_version))
    UNION ALL SELECT 'patient_record', site, link, value FROM (SELECT DISTINCT * FROM patient_record)
        UNPIVOT (value FOR link IN (patient_id, location_id, patient_program_id, encounter_id, parent_order_group,
                                    previous_order_group, person_a, person_b, patient_related_to, obs_group_id))
    UNION ALL SELECT 'child_record', site, link, value FROM (SELECT DISTINCT * FROM child_record)
        UNPIVOT (value FOR link IN (provider_id, visit_id, encounter_id, appointment_id, client_id, manifest_id, order_id))
),
aimed AS (
    SELECT *, CASE WHEN table_name = 'patient' OR column_name IN ('person_a', 'person_b') THEN 'person'
                   WHEN column_name = 'patient_related_to' THEN 'patient'
                   WHEN column_name IN ('order_id', 'previous_order_id') THEN 'clinical_order'
                   WHEN column_name = 'orderer' THEN 'provider'
                   WHEN column_name IN ('appointment_id', 'related_appointment_id') THEN 'patient_appointment'
                   WHEN column_name IN ('parent_order_group', 'previous_order_group') THEN 'order_group'
                   WHEN column_name IN ('obs_group_id', 'previous_version') THEN 'obs'
                   WHEN column_name = 'client_id' THEN 'patient_contact'
                   WHEN column_name = 'manifest_id' THEN 'lab_manifest'
                   ELSE replace(column_name, '_id', '') END AS parent
    FROM links
    WHERE id IS NOT NULL
),
judged AS (
    SELECT *, NOT if(parent = 'location', id IN (SELECT location_id FROM facility), EXISTS (
                  SELECT 1 FROM given_rows p WHERE p.entity = a.parent AND p.site = a.site AND p.id = a.id)) AS orphan
    FROM aimed a
)
SELECT site, table_name, column_name, count(*) AS checked, count(*) FILTER (orphan) AS orphans,
       count(DISTINCT id) FILTER (orphan) AS missing_parents
FROM judged
GROUP BY site, table_name, column_name
