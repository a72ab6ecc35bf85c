-- The added observations, as stored.
SELECT source_site AS site, source_id, id AS target_id,
       person_id, encounter_id, order_id, obs_group_id, previous_version, concept_id, obs_datetime,
       value_numeric, value_text, creator, uuid
FROM merged_obs
WHERE source_id IS NOT NULL
