-- The person map, with columns of each target.
SELECT m.site, m.source_id, m.target_id, p.source_id IS NOT NULL AS added,
       coalesce(p.uuid_action <> 'kept', false) AS uuid_replaced, p.uuid, p.gender, p.birthdate, p.creator
FROM person_map m JOIN merged_person p ON p.id = m.target_id
