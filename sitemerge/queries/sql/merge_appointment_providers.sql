-- The added appointment providers, as stored.
SELECT source_site AS site, source_id, id AS target_id,
       appointment_id, provider_id, response, creator, uuid
FROM merged_appointment_provider
WHERE source_id IS NOT NULL
