-- The added provider links whose provider became null.
SELECT entity, site, id AS source_id, target_id
FROM (SELECT * FROM added_appointment_provider UNION ALL SELECT * FROM added_encounter_provider)
WHERE provider_id IS NULL
