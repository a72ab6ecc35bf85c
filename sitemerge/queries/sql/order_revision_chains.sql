-- Lists every order that each order can reach, and groups by the lowest of them.
WITH RECURSIVE linked AS (
    SELECT o.site, unnest([o.id, p.id]) AS one, unnest([p.id, o.id]) AS other
    FROM site_clinical_order o JOIN site_clinical_order p ON p.site = o.site AND p.id = o.previous_order_id
),
reach AS (
    SELECT site, one AS id, one AS reached FROM linked
    UNION
    SELECT r.site, r.id, l.other FROM reach r JOIN linked l ON l.site = r.site AND l.one = r.reached
),
members AS (
    SELECT *, coalesce(uuid IN (SELECT uuid FROM central_clinical_order), false) AS held
    FROM site_clinical_order JOIN (SELECT site, id, min(reached) AS history_id FROM reach GROUP BY site, id) USING (site, id)
)
SELECT site, history_id, count(*) OVER history AS order_count, count(*) FILTER (held) OVER history AS in_central,
       id AS latest_order_id, order_action AS latest_action, held AS latest_in_central
FROM members
WINDOW history AS (PARTITION BY site, history_id)
QUALIFY order_count > 1 AND row_number() OVER (history ORDER BY date_activated DESC NULLS LAST, id DESC) = 1
