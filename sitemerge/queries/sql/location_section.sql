-- How many merged rows have the fallback location once it is filled in.
WITH fallback AS (SELECT min(location_id) AS id FROM facility WHERE name = 'Velmora Road Dispensary'),
placed AS (
    SELECT 'encounter' AS table_name, location_id FROM merged_encounter
    UNION ALL SELECT 'visit', location_id FROM merged_visit
    UNION ALL SELECT 'obs', location_id FROM unlinked_obs
)
SELECT table_name, id AS location_id,
       (SELECT count(*) FROM placed p WHERE p.table_name = t.table_name AND coalesce(p.location_id, t.id) = t.id) AS records_updated
FROM (SELECT unnest(['encounter', 'visit', 'obs']) AS table_name, id FROM fallback) t
