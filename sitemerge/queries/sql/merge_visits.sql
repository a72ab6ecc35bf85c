-- The added visits, as stored.
SELECT source_site AS site, source_id, id AS target_id,
       patient_id, date_started, date_stopped, location_id, voided, creator, uuid
FROM merged_visit
WHERE source_id IS NOT NULL
