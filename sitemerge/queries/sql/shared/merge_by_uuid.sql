-- The usual merge of an entity from its candidates: skip known uuids, number the rest, map by uuid.
added_{entity} AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM central_{entity}) + row_number() OVER (ORDER BY site, id) AS target_id
    FROM (
        SELECT * FROM candidate_{entity} s
        WHERE NOT EXISTS (SELECT 1 FROM central_{entity} c WHERE c.uuid = s.uuid)
        QUALIFY uuid IS NULL OR row_number() OVER (PARTITION BY uuid ORDER BY site, id) = 1
    )
),
{result} AS (
    SELECT * FROM central_{entity}
    UNION ALL BY NAME
    SELECT * EXCLUDE (target_id) REPLACE (target_id AS id, target_id AS {id_column}, 'central' AS site),
           site AS source_site, id AS source_id
    FROM added_{entity}
),
{entity}_map AS (
    SELECT s.site, s.id AS source_id, min(m.id) AS target_id, s.uuid AS source_uuid
    FROM site_{entity} s JOIN {result} m ON m.uuid = s.uuid
    GROUP BY s.site, s.id, s.uuid
)
