-- Counts over all charts of a site, and its rows whose uuid central has.
WITH charts AS (
    SELECT s.site, s.table_name, count(*) AS source_count,
           count(*) FILTER (EXISTS (
               SELECT 1 FROM chart_rows c WHERE c.site = 'central' AND c.table_name = s.table_name AND c.uuid = s.uuid)) AS found,
           (SELECT count(*) FROM chart_rows c
            WHERE c.site = 'central' AND c.table_name = s.table_name AND c.owner = m.target_id) AS dest_count
    FROM chart_rows s LEFT JOIN given_person_map m ON m.site = s.site AND m.source_id = s.owner
    WHERE s.site <> 'central'
    GROUP BY s.site, s.table_name, s.owner, m.target_id
)
SELECT site, table_name, count(*) AS patients, count(*) FILTER (source_count = dest_count) AS matching_patients,
       sum(source_count)::BIGINT AS total_source, sum(dest_count)::BIGINT AS total_dest,
       sum(found)::BIGINT AS found_by_uuid, 100::DOUBLE * total_dest / total_source AS migration_rate
FROM charts
GROUP BY site, table_name
