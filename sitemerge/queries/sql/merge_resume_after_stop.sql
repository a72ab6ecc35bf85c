-- The rows that each section adds, when the first attempt stops in the eighth.
WITH added AS (
    SELECT entity, count(source_id) AS added FROM merged_rows GROUP BY entity
    UNION ALL SELECT 'drug_order', count(*) FROM attached_details
    UNION ALL SELECT 'user_role', (SELECT count(*) FROM merged_grants) - count(*) FROM all_grants WHERE site = 'central'
)
SELECT position, section, if(position <= 7, 1, 2) AS published_by_run,
       (SELECT coalesce(sum(added), 0)::BIGINT FROM added WHERE list_contains(entities, entity)) AS rows_added
FROM sections
