-- The central chart rows whose uuid is not at the patient's home site.
SELECT c.entity, c.id AS central_id, p.id AS person_id, p.origin_site, c.uuid,
       EXISTS (SELECT 1 FROM chart_rows s WHERE s.entity = c.entity AND s.uuid = c.uuid AND s.site <> 'central') AS at_other_site
FROM chart_rows c JOIN central_person p ON p.id = c.owner
WHERE c.site = 'central' AND c.uuid IS NOT NULL AND p.origin_site IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM chart_rows s WHERE s.entity = c.entity AND s.uuid = c.uuid AND s.site = p.origin_site)
