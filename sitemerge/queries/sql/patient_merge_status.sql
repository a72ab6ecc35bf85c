-- What central holds of each live site patient.
SELECT *, CASE WHEN target_id IS NULL THEN 'unmapped'
               WHEN target_id IN (SELECT id FROM central_patient) THEN 'merged'
               ELSE 'pending' END AS merge_status
FROM (
    SELECT site, id AS source_id,
           (SELECT min(c.id) FROM central_person c WHERE c.origin_site = s.site AND c.person_id2 = s.id) AS target_id
    FROM site_patient s
    WHERE voided = 0
)
