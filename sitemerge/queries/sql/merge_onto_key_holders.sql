WITH RECURSIVE turns AS (SELECT *, row_number() OVER (ORDER BY site, id) AS turn FROM candidate_visit),
all_keys AS (
    SELECT turn, id, unnest([1, 2]) AS place, unnest(['uuid', 'start']) AS name,
           unnest(['uuid ' || uuid, 'start ' || patient_id || ' ' || date_started]) AS value
    FROM (FROM turns UNION ALL BY NAME FROM central_visit)
),
{job shared/inserted_in_turn},
stand_ins AS (
    SELECT turn, min(holder_id) AS stand_in FROM all_keys JOIN holders USING (value) WHERE since < turn GROUP BY turn
),
targets AS (
    SELECT s.site, s.id AS source_id, coalesce(u.lowest_id, a.target_id, i.stand_in) AS target_id, c.clash_key
    FROM site_visit s
    LEFT JOIN (SELECT value, min(holder_id) AS lowest_id FROM holders GROUP BY value) u ON u.value = 'uuid ' || s.uuid
    LEFT JOIN turns t ON t.site = s.site AND t.id = s.id
    LEFT JOIN added a ON a.turn = t.turn
    LEFT JOIN stand_ins i ON i.turn = t.turn
    LEFT JOIN clashes c ON c.turn = t.turn
),
parents AS (
    SELECT visit_id FROM central_encounter
    UNION ALL
    SELECT m.target_id
    FROM added_encounter a
    JOIN site_encounter s ON s.site = a.site AND s.id = a.id
    JOIN targets m ON m.site = s.site AND m.source_id = s.visit_id
)
SELECT site, source_id, target_id, clash_key, count(visit_id) AS children
FROM targets LEFT JOIN parents ON visit_id = target_id
WHERE target_id IS NOT NULL
GROUP BY ALL
