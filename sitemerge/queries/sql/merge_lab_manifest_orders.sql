-- The added shipped samples, as stored.
SELECT source_site AS site, source_id, id AS target_id,
       manifest_id, order_id, sample_type, payload, result, uuid
FROM merged_lab_manifest_order
WHERE source_id IS NOT NULL
