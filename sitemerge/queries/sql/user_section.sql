-- The verification counts of the section, per site.
SELECT site,
       (SELECT count(*) FROM site_users r WHERE r.site = s.site) AS source_users,
       (SELECT count(*) FROM account_map r WHERE r.site = s.site) AS merged_users,
       (SELECT count(*) FROM all_grants r WHERE r.site = s.site) AS source_roles,
       (SELECT count(*) FROM carried_grants r WHERE r.site = s.site) AS merged_roles,
       (SELECT count(*) FROM merged_grants
        WHERE user_id IN (SELECT target_id FROM account_map m WHERE m.site = s.site)) AS roles_in_target
FROM (SELECT DISTINCT site FROM site_users) s
