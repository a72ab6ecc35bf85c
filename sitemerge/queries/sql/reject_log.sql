-- Every site row that is not added, with the first reason that applies.
WITH inactive AS (
    SELECT 'person' AS entity, site, id FROM site_person WHERE voided IS DISTINCT FROM 0
    UNION ALL SELECT 'patient', site, id FROM site_patient WHERE voided IS DISTINCT FROM 0
    UNION ALL SELECT entity, site, id FROM site_person_name WHERE voided IS DISTINCT FROM 0
    UNION ALL SELECT entity, site, id FROM site_person_address WHERE voided IS DISTINCT FROM 0
    UNION ALL SELECT entity, site, id FROM site_provider_attribute WHERE voided IS DISTINCT FROM 0
    UNION ALL SELECT entity, site, id FROM site_users WHERE retired IS DISTINCT FROM 0
    UNION ALL SELECT entity, site, id FROM site_provider WHERE retired IS DISTINCT FROM 0
),
built_in AS (SELECT entity, site, id FROM site_users WHERE coalesce(system_id, 'admin') IN ('admin', 'daemon')),
with_parents AS (
    SELECT 'person' AS entity, site, id FROM site_person
    UNION ALL SELECT 'patient', site, source_id FROM patient_map
    UNION ALL SELECT entity, site, id FROM site_person_name s SEMI JOIN person_map m ON m.site = s.site AND m.source_id = s.person_id
    UNION ALL SELECT entity, site, id FROM site_person_address s SEMI JOIN person_map m ON m.site = s.site AND m.source_id = s.person_id
    UNION ALL SELECT entity, site, id FROM site_risk_score s SEMI JOIN patient_map m ON m.site = s.site AND m.source_id = s.patient_id
    UNION ALL SELECT 'users', site, id FROM candidate_users
    UNION ALL SELECT 'provider', site, id FROM candidate_provider
    UNION ALL SELECT 'provider_attribute', site, id FROM candidate_provider_attribute
    UNION ALL SELECT 'patient_program', site, id FROM candidate_patient_program
    UNION ALL SELECT 'patient_identifier', site, id FROM candidate_patient_identifier
    UNION ALL SELECT 'patient_appointment', site, id FROM candidate_patient_appointment
    UNION ALL SELECT 'appointment_provider', site, id FROM candidate_appointment_provider
    UNION ALL SELECT 'appointment_audit', site, id FROM candidate_appointment_audit
    UNION ALL SELECT 'visit', site, id FROM candidate_visit
    UNION ALL SELECT 'visit_attribute', site, id FROM candidate_visit_attribute
    UNION ALL SELECT 'encounter', site, id FROM candidate_encounter
    UNION ALL SELECT 'encounter_provider', site, id FROM candidate_encounter_provider
    UNION ALL SELECT 'clinical_order', site, id FROM candidate_clinical_order
    UNION ALL SELECT 'order_group', site, id FROM candidate_order_group
    UNION ALL SELECT 'obs', site, id FROM candidate_obs
    UNION ALL SELECT 'relationship', site, id FROM candidate_relationship
    UNION ALL SELECT 'patient_contact', site, id FROM candidate_patient_contact
    UNION ALL SELECT 'client_trace', site, id FROM candidate_client_trace
    UNION ALL SELECT 'lab_manifest', site, id FROM candidate_lab_manifest
    UNION ALL SELECT 'lab_manifest_order', site, id FROM candidate_lab_manifest_order
)
SELECT entity, site, id AS source_id,
       CASE WHEN inactive.id IS NOT NULL THEN 'inactive'
            WHEN built_in.id IS NOT NULL THEN 'system_account'
            WHEN with_parents.id IS NULL THEN 'parent_missing'
            WHEN entity IN ('person', 'person_name', 'person_address', 'patient', 'risk_score') THEN 'already_central'
            WHEN EXISTS (SELECT 1 FROM given_rows c WHERE c.site = 'central' AND c.entity = g.entity AND c.uuid = g.uuid)
                THEN 'already_central'
            ELSE 'duplicate_uuid' END AS reason
FROM given_rows g
LEFT JOIN inactive USING (entity, site, id)
LEFT JOIN built_in USING (entity, site, id)
LEFT JOIN with_parents USING (entity, site, id)
WHERE site <> 'central'
  AND NOT EXISTS (SELECT 1 FROM merged_rows m WHERE m.entity = g.entity AND m.source_site = g.site AND m.source_id = g.id)
