-- The added relationships, as stored.
SELECT source_site AS site, source_id, id AS target_id,
       person_a, person_b, relationship_type, creator, uuid
FROM merged_relationship
WHERE source_id IS NOT NULL
