-- Every grant in central after the merge.
SELECT user_id, role,
       NOT EXISTS (SELECT 1 FROM all_grants g WHERE g.site = 'central' AND g.id = m.user_id AND g.role = m.role) AS added
FROM merged_grants m
