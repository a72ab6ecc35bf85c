-- Walks down from every root; a correction that is never reached is in or below a loop.
WITH RECURSIVE reached AS (
    SELECT site, id, if(previous_version IS NULL, 'complete', 'broken') AS state, id AS root_id, 0 AS depth
    FROM all_obs o
    WHERE NOT EXISTS (SELECT 1 FROM all_obs p WHERE p.site = o.site AND p.id = o.previous_version)
    UNION ALL
    SELECT o.site, o.id, r.state, r.root_id, r.depth + 1
    FROM reached r JOIN all_obs o ON o.site = r.site AND o.previous_version = r.id
)
SELECT site, obs_id, coalesce(state, 'loop') AS state, root_id, depth
FROM all_obs LEFT JOIN reached USING (site, id)
WHERE previous_version IS NOT NULL
