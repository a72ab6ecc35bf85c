-- A merge deletes nothing, and of an old row it changes only links within its table, locations, details and roles.
WITH fallback AS (SELECT min(location_id) AS id FROM facility WHERE name = 'Velmora Road Dispensary'),
changed (entity, id, name) AS (
    {for encounter visit obs patient_identifier patient_program:
        SELECT '$name', id, 'location_id' FROM central_$name WHERE location_id IS NULL AND (FROM fallback) IS NOT NULL}
    UNION ALL {for obs_group_id previous_version:
        SELECT 'obs', id, '$name' FROM central_obs o JOIN merged_obs n USING (id) WHERE o.$name IS DISTINCT FROM n.$name}
    UNION ALL {for previous_order_id drug_order:
        SELECT 'clinical_order', id, '$name' FROM central_clinical_order o JOIN merged_clinical_order n USING (id)
        WHERE o.$name IS DISTINCT FROM n.$name}
    UNION ALL {for parent_order_group previous_order_group:
        SELECT 'order_group', id, '$name' FROM central_order_group o JOIN merged_order_group n USING (id)
        WHERE o.$name IS DISTINCT FROM n.$name}
    UNION ALL
    SELECT 'patient_appointment', id, 'related_appointment_id'
    FROM central_patient_appointment o JOIN merged_patient_appointment n USING (id)
    WHERE o.related_appointment_id IS DISTINCT FROM n.related_appointment_id
    UNION ALL
    SELECT 'users', id, 'roles' FROM central_users u
    WHERE (SELECT count(*) FROM merged_grants WHERE user_id = u.id) > len(list_distinct(coalesce(roles, [])))
)
SELECT entity, id AS row_id, 'updated' AS change_type, string_agg(name, ',' ORDER BY name) AS changed_columns
FROM changed GROUP BY entity, id
UNION ALL
SELECT entity, id, 'inserted', NULL FROM merged_rows WHERE source_id IS NOT NULL
