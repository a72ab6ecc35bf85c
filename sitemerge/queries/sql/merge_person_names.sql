-- The added names, as stored.
SELECT source_site AS site, source_id, id AS target_id,
       person_id, uuid, uuid_action <> 'kept' AS uuid_replaced, preferred, given_name, family_name, creator
FROM merged_person_name
WHERE source_id IS NOT NULL
