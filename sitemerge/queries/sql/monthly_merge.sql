-- Row counts per entity in the sites, and in central before and after the merge.
WITH counted AS (
    SELECT entity, if(site = 'central', 'before', 'source') AS side FROM given_rows
    UNION ALL SELECT 'user_role', if(site = 'central', 'before', 'source') FROM all_grants
    UNION ALL SELECT 'drug_order', if(site = 'central', 'before', 'source') FROM all_clinical_order WHERE drug_order IS NOT NULL
    UNION ALL SELECT entity, 'after' FROM merged_rows
    UNION ALL SELECT 'user_role', 'after' FROM merged_grants
    UNION ALL SELECT 'drug_order', 'after' FROM merged_clinical_order WHERE drug_order IS NOT NULL
    UNION ALL SELECT unnest(entities), NULL FROM sections
)
SELECT entity,
       count(*) FILTER (side = 'source') AS source_rows,
       count(*) FILTER (side = 'before') AS central_before,
       count(*) FILTER (side = 'after') - count(*) FILTER (side = 'before') AS added,
       count(*) FILTER (side = 'after') AS central_after
FROM counted
GROUP BY entity
