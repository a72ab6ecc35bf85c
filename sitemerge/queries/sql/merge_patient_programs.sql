-- The added enrolments, as stored.
SELECT source_site AS site, source_id, id AS target_id,
       patient_id, program_id, date_enrolled, location_id, creator, uuid
FROM merged_patient_program
WHERE source_id IS NOT NULL
