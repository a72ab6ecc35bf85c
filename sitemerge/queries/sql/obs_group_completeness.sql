-- Walks down from every outermost group and counts what central has of its tree.
WITH RECURSIVE tree AS (
    SELECT site, id AS top_id, id, uuid, 0 AS level
    FROM site_obs o
    WHERE NOT EXISTS (SELECT 1 FROM site_obs p WHERE p.site = o.site AND p.id = o.obs_group_id)
    UNION ALL
    SELECT o.site, t.top_id, o.id, o.uuid, t.level + 1
    FROM tree t JOIN site_obs o ON o.site = t.site AND o.obs_group_id = t.id
)
SELECT site, top_id AS obs_id, count(*) AS tree_rows, max(level) AS depth,
       count(*) FILTER (held) AS in_central,
       CASE WHEN in_central = tree_rows THEN 'whole' WHEN in_central = 0 THEN 'absent' ELSE 'partial' END AS state
FROM (SELECT *, uuid IN (SELECT uuid FROM central_obs) AS held FROM tree)
GROUP BY site, top_id
HAVING count(*) > 1
