-- The added providers, as stored.
SELECT source_site AS site, source_id, id AS target_id,
       person_id, name, identifier, creator, uuid
FROM merged_provider
WHERE source_id IS NOT NULL
