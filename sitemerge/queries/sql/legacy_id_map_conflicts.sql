-- The site persons whose old id is ambiguous in central.
SELECT * FROM (
    SELECT s.site, s.id AS person_id,
           count(*) FILTER (c.origin_site = s.site) AS copies,
           min(c.id) FILTER (c.origin_site = s.site) AS first_id,
           max(c.id) FILTER (c.origin_site = s.site) AS last_id,
           max(c.id) AS any_site_id
    FROM site_person s JOIN central_person c ON c.person_id2 = s.id
    GROUP BY s.site, s.id
) WHERE copies > 1 OR any_site_id IS DISTINCT FROM last_id
