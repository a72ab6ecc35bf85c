-- The central copies of each origin.
SELECT origin_site AS site, person_id2 AS old_person_id, max(id) AS new_person_id, min(id) AS first_person_id,
       count(*) AS copies
FROM central_person
WHERE origin_site IS NOT NULL AND person_id2 IS NOT NULL
GROUP BY origin_site, person_id2
