-- The verification counts of the section, per site.
SELECT site,
       (SELECT count(*) FROM site_clinical_order r WHERE r.site = s.site) AS source_orders,
       (SELECT count(*) FROM clinical_order_map r WHERE r.site = s.site) AS migrated_orders,
       (SELECT count(*) FROM site_clinical_order r ANTI JOIN clinical_order_map m ON m.site = r.site AND m.source_id = r.id
        WHERE r.site = s.site) AS unmigrated_orders,
       (SELECT count(*) FROM site_obs r WHERE r.site = s.site) AS source_obs,
       (SELECT count(*) FROM obs_map r WHERE r.site = s.site) AS migrated_obs,
       (SELECT count(*) FROM site_obs r ANTI JOIN obs_map m ON m.site = r.site AND m.source_id = r.id
        WHERE r.site = s.site) AS unmigrated_obs
FROM (SELECT site FROM site_clinical_order UNION SELECT site FROM site_obs) s
