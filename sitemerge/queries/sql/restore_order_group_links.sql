-- The merged orders that get their order group back.
SELECT o.target_id AS order_id, g.target_id AS order_group_id, s.site, s.id AS source_id
FROM site_clinical_order s
JOIN clinical_order_map o ON o.site = s.site AND o.source_id = s.id
JOIN order_group_map g ON g.site = s.site AND g.source_id = s.order_group_id
WHERE o.target_id IN (SELECT id FROM unlinked_clinical_order WHERE order_group_id IS NULL)
QUALIFY row_number() OVER (PARTITION BY o.target_id ORDER BY s.site, s.id) = 1
