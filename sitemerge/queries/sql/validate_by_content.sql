WITH {job shared/chart_records},
contents AS (
    SELECT r.entity, coalesce(m.site, r.site) AS site, coalesce(m.source_id, r.owner) AS patient_id, r.uuid,
           r.content::VARCHAR AS content, [v.uuid, e.uuid, o.uuid] AS parents,
           count(*) FILTER (r.side = 'site') AS source_rows, count(*) FILTER (r.side = 'merged') AS dest_rows
    FROM records r
    LEFT JOIN patient_map m ON m.target_id = if(r.side = 'merged', r.owner, NULL)
    LEFT JOIN (FROM records WHERE entity = 'visit') v ON v.side = r.side AND v.site = r.site AND v.id = r.visit_id
    LEFT JOIN (FROM records WHERE entity = 'encounter') e ON e.side = r.side AND e.site = r.site AND e.id = r.encounter_id
    LEFT JOIN (FROM records WHERE entity = 'clinical_order') o ON o.side = r.side AND o.site = r.site AND o.id = r.order_id
    WHERE r.side = 'site' OR m.target_id IS NOT NULL
    GROUP BY ALL
),
differing AS (
    SELECT entity, site, patient_id, uuid, sum(c.source_rows)::BIGINT AS source_rows, sum(c.dest_rows)::BIGINT AS dest_rows
    FROM contents c
    GROUP BY entity, site, patient_id, uuid
    HAVING bool_or(c.source_rows <> c.dest_rows)
)
SELECT *, CASE WHEN dest_rows = 0 THEN 'missing' WHEN source_rows = 0 THEN 'extra' ELSE 'changed' END AS status FROM differing
