-- The mapped persons with more than one preferred address.
SELECT person_id AS new_person_id, count(*) AS preferred_addresses
FROM merged_person_address
WHERE preferred = 1 AND person_id IN (SELECT target_id FROM person_map)
GROUP BY person_id
HAVING count(*) > 1
