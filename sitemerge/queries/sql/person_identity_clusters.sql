-- Lists every person that each person can reach, and takes the first of them.
WITH RECURSIVE marks AS (
    SELECT site, id, 'uuid ' || uuid AS mark FROM all_person
    UNION
    SELECT site, patient_id, 'number ' || upper(trim(identifier, ' '))
    FROM all_patient_identifier i SEMI JOIN all_person p ON p.site = i.site AND p.id = i.patient_id
    WHERE identifier_type = 1 AND voided = 0 AND regexp_full_match(identifier, ' *[Nn][Rr][0-9]{10} *')
),
links AS (
    SELECT a.site, a.id, b.site AS other_site, b.id AS other_id FROM marks a JOIN marks b USING (mark)
    UNION
    SELECT unnest([c.site, p.site]), unnest([c.id, p.id]), unnest([p.site, c.site]), unnest([p.id, c.id])
    FROM central_person c JOIN all_person p ON p.site = c.origin_site AND p.id = c.person_id2
),
reach AS (
    SELECT site, id, site AS other_site, id AS other_id FROM all_person
    UNION
    SELECT r.site, r.id, l.other_site, l.other_id FROM reach r JOIN links l ON l.site = r.other_site AND l.id = r.other_id
)
SELECT site, id AS person_id, min(other_site) AS cluster_site,
       first(other_id ORDER BY other_site, other_id) AS cluster_person_id, count(*) AS cluster_size
FROM reach
GROUP BY site, id
