-- The verification counts of the section, per site.
SELECT site,
       (SELECT count(*) FROM site_provider r WHERE r.site = s.site) AS source_providers,
       (SELECT count(*) FROM provider_map r WHERE r.site = s.site) AS merged_providers,
       (SELECT count(*) FROM site_provider r ANTI JOIN provider_map m ON m.site = r.site AND m.source_id = r.id
        WHERE r.site = s.site) AS unmerged_providers,
       (SELECT count(*) FROM site_provider_attribute r WHERE r.site = s.site) AS source_attributes,
       (SELECT count(*) FROM provider_map m JOIN merged_provider_attribute c ON c.provider_id = m.target_id
        WHERE m.site = s.site) AS merged_attributes
FROM (SELECT site FROM site_provider UNION SELECT site FROM site_provider_attribute) s
