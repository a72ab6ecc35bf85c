-- The added encounter providers, as stored.
SELECT source_site AS site, source_id, id AS target_id,
       encounter_id, provider_id, encounter_role_id, creator, uuid
FROM merged_encounter_provider
WHERE source_id IS NOT NULL
