-- The added identifiers, as stored.
SELECT source_site AS site, source_id, id AS target_id,
       patient_id, patient_program_id, identifier, identifier_type, creator, uuid
FROM merged_patient_identifier
WHERE source_id IS NOT NULL
