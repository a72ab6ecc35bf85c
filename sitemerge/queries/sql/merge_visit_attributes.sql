-- The added visit attributes, as stored.
SELECT source_site AS site, source_id, id AS target_id,
       visit_id, attribute_type_id, value_reference, creator, uuid
FROM merged_visit_attribute
WHERE source_id IS NOT NULL
