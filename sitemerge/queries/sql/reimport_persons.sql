-- The person map after every live site person was added once more.
WITH fresh AS (
    SELECT site, id,
           (SELECT coalesce(max(id), 0) FROM central_person) + row_number() OVER (ORDER BY site, id) AS new_id,
           uuid IN (SELECT uuid FROM central_person)
               OR (uuid IS NOT NULL AND row_number() OVER (PARTITION BY uuid ORDER BY site, id) > 1) AS clashes
    FROM site_person
    WHERE voided = 0
),
earlier AS (
    SELECT origin_site AS site, person_id2 AS id, max(person_id) AS old_id, count(*) AS old_copies
    FROM central_person
    GROUP BY origin_site, person_id2
)
SELECT site, id AS source_id, coalesce(new_id, old_id) AS target_id, old_id AS previous_target_id,
       coalesce(old_copies, 0) + (new_id IS NOT NULL)::INTEGER AS copies, coalesce(clashes, false) AS uuid_replaced
FROM site_person LEFT JOIN fresh USING (site, id) LEFT JOIN earlier USING (site, id)
WHERE coalesce(new_id, old_id) IS NOT NULL
