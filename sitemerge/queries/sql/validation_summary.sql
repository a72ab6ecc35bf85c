-- The validation findings summed per site and table.
SELECT * EXCLUDE (hundredths),
       if(total_source = 0, '0%', printf('%d.%02d%%', hundredths // 100, hundredths % 100)) AS migration_rate
FROM (
    SELECT site, table_name, sum(source_count)::BIGINT AS total_source, sum(dest_count)::BIGINT AS total_dest,
           sum(discrepancy)::BIGINT AS total_discrepancy, count(*) AS discrepancy_cases,
           (100000 * total_dest // nullif(total_source, 0) + 5) // 10 AS hundredths
    FROM findings
    WHERE central_as = 'given'
    GROUP BY site, table_name
)
