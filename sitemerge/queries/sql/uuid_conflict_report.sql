-- How the uuids of each site and entity recur elsewhere.
WITH held AS (
    SELECT *, translate(trim(uuid, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tidy
    FROM given_rows
    WHERE entity NOT IN ('patient', 'risk_score')
),
judged AS (
    SELECT entity, site, uuid,
           EXISTS (SELECT 1 FROM held o WHERE o.entity = s.entity AND o.uuid = s.uuid AND o.site = 'central') AS central,
           EXISTS (SELECT 1 FROM held o WHERE o.entity = s.entity AND o.tidy = s.tidy AND o.site = 'central') AS alike,
           EXISTS (SELECT 1 FROM held o
                   WHERE o.entity = s.entity AND o.uuid = s.uuid AND o.site <> 'central' AND o.site <> s.site) AS other,
           EXISTS (SELECT 1 FROM held o WHERE o.entity = s.entity AND o.uuid = s.uuid AND o.site = s.site AND o.id <> s.id) AS own
    FROM held s
    WHERE site <> 'central'
)
SELECT entity, site, count(*) AS source_rows, count(*) FILTER (uuid IS NULL) AS null_uuid,
       count(*) FILTER (central) AS in_central, count(*) FILTER (other) AS in_other_site,
       count(*) FILTER (own) AS shared_in_site, count(*) FILTER (alike AND NOT central) AS near_central
FROM judged
GROUP BY entity, site
