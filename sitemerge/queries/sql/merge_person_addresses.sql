-- The added addresses, as stored.
SELECT source_site AS site, source_id, id AS target_id,
       person_id, uuid, uuid_action, preferred, address1, city_village, postal_code
FROM merged_person_address
WHERE source_id IS NOT NULL
