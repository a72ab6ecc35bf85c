-- The added order groups, as stored.
SELECT source_site AS site, source_id, id AS target_id,
       patient_id, encounter_id, parent_order_group, previous_order_group, order_set_id, creator, uuid
FROM merged_order_group
WHERE source_id IS NOT NULL
