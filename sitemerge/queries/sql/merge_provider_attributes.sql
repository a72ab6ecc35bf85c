-- The added provider attributes, as stored.
SELECT source_site AS site, source_id, id AS target_id,
       provider_id, attribute_type_id, value_reference, creator, uuid
FROM merged_provider_attribute
WHERE source_id IS NOT NULL
