-- The keys that stop a strict load.
WITH accounts AS (SELECT * FROM site_users WHERE retired = 0 AND system_id <> 'admin' AND system_id <> 'daemon')
SELECT * FROM (
    SELECT 'user_uuid' AS check_name, site, uuid AS key_value, count(*) AS site_rows,
           (SELECT count(*) FROM central_users c WHERE c.uuid = a.uuid) AS central_rows
    FROM accounts a GROUP BY site, uuid
    UNION ALL SELECT 'user_system_id', site, system_id, count(*), 0 FROM accounts GROUP BY site, system_id
    UNION ALL SELECT 'user_person', site, person_id::VARCHAR, count(*), 0 FROM accounts GROUP BY site, person_id
    UNION ALL SELECT 'order_group_uuid', site, uuid, count(*), 0
    FROM site_order_group ANTI JOIN central_order_group USING (uuid) GROUP BY site, uuid
) WHERE key_value IS NOT NULL AND site_rows + central_rows > 1
