-- The added encounters, as stored.
SELECT source_site AS site, source_id, id AS target_id,
       patient_id, visit_id, encounter_type, encounter_datetime, location_id, creator, uuid
FROM merged_encounter
WHERE source_id IS NOT NULL
