WITH {each table: given_$name AS (FROM $name)},
known AS (
    WITH {each table:
        $name AS (FROM given_$name WHERE site = 'central' OR coalesce(date_created < '2024-12-01 02:00:00', true))},
    {merged_database}
    {for visit encounter clinical_order obs patient_program: SELECT DISTINCT '$name' AS entity, uuid FROM merged_$name}
),
sent AS (WITH {merged_database} {for visit encounter clinical_order obs patient_program:
    SELECT '$name' AS entity, site, uuid, date_created FROM site_$name})
SELECT entity, site, count(known.uuid) AS known_rows, count(sent.uuid) - count(known.uuid) AS new_rows,
       count(*) - count(sent.uuid) AS rows_without_uuid,
       min(date_created) FILTER (sent.uuid IS NOT NULL AND known.uuid IS NULL) AS waiting_since
FROM sent LEFT JOIN known USING (entity, uuid)
GROUP BY entity, site
