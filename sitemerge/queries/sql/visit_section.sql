-- The verification counts of the section, per site.
SELECT site,
       (SELECT count(*) FROM site_visit r WHERE r.site = s.site) AS source_visits,
       (SELECT count(*) FROM visit_map r WHERE r.site = s.site) AS migrated_visits,
       (SELECT count(*) FROM site_visit r ANTI JOIN visit_map m ON m.site = r.site AND m.source_id = r.id
        WHERE r.site = s.site) AS unmigrated_visits,
       (SELECT count(*) FROM site_visit_attribute r WHERE r.site = s.site) AS source_attributes,
       (SELECT count(*) FROM visit_map m JOIN merged_visit_attribute c ON c.visit_id = m.target_id
        WHERE m.site = s.site) AS migrated_attributes
FROM (SELECT site FROM site_visit UNION SELECT site FROM site_visit_attribute) s
