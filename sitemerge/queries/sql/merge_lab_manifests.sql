-- The added shipments, as stored.
SELECT source_site AS site, source_id, id AS target_id,
       identifier, status, dispatch_date, creator, uuid
FROM merged_lab_manifest
WHERE source_id IS NOT NULL
