-- The added traces, as stored.
SELECT source_site AS site, source_id, id AS target_id,
       client_id, contact_type, status, encounter_date, uuid
FROM merged_client_trace
WHERE source_id IS NOT NULL
