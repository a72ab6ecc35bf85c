-- The central rows that get the fallback location.
SELECT * FROM (
    SELECT entity, id AS row_id, (SELECT min(location_id) FROM facility WHERE name = 'Velmora Road Dispensary') AS location_id
    FROM (
        SELECT 'encounter' AS entity, id FROM central_encounter WHERE location_id IS NULL
        UNION ALL SELECT 'visit', id FROM central_visit WHERE location_id IS NULL
        UNION ALL SELECT 'obs', id FROM central_obs WHERE location_id IS NULL
        UNION ALL SELECT entity, id FROM central_patient_identifier WHERE location_id IS NULL
        UNION ALL SELECT entity, id FROM central_patient_program WHERE location_id IS NULL
    )
) WHERE location_id IS NOT NULL
