-- The user map, with columns of each target.
SELECT m.site, m.source_id, m.target_id, m.added, u.person_id, u.system_id, u.username, u.creator
FROM account_map m JOIN merged_users u ON u.id = m.target_id
