-- The verification counts of the section, per site.
SELECT site,
       (SELECT count(*) FROM site_encounter r WHERE r.site = s.site) AS source_encounters,
       (SELECT count(*) FROM encounter_map r WHERE r.site = s.site) AS migrated_encounters,
       (SELECT count(*) FROM site_encounter r ANTI JOIN encounter_map m ON m.site = r.site AND m.source_id = r.id
        WHERE r.site = s.site) AS unmigrated_encounters,
       (SELECT count(*) FROM site_encounter_provider r WHERE r.site = s.site) AS source_providers,
       (SELECT count(*) FROM encounter_map m JOIN merged_encounter_provider c ON c.encounter_id = m.target_id
        WHERE m.site = s.site) AS migrated_providers
FROM (SELECT site FROM site_encounter UNION SELECT site FROM site_encounter_provider) s
