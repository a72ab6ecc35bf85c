-- The audit users of the added clinical rows, through the user map.
WITH audited AS (
    SELECT 'visit' AS entity, site, id, creator, changed_by, voided_by FROM site_visit SEMI JOIN added_visit USING (site, id)
    UNION ALL SELECT 'encounter', site, id, creator, changed_by, voided_by
    FROM site_encounter SEMI JOIN added_encounter USING (site, id)
    UNION ALL SELECT 'clinical_order', site, id, creator, NULL, voided_by
    FROM site_clinical_order SEMI JOIN added_clinical_order USING (site, id)
    UNION ALL SELECT 'obs', site, id, creator, NULL, voided_by FROM site_obs SEMI JOIN added_obs USING (site, id)
)
SELECT r.entity, r.site, r.id AS source_id,
       coalesce(a.target_id, 1) AS creator,
       if(r.changed_by IS NULL, NULL, coalesce(b.target_id, 1)) AS changed_by,
       if(r.voided_by IS NULL, NULL, coalesce(c.target_id, 1)) AS voided_by,
       (a.target_id IS NULL)::INTEGER
           + (r.changed_by IS NOT NULL AND b.target_id IS NULL)::INTEGER
           + (r.voided_by IS NOT NULL AND c.target_id IS NULL)::INTEGER AS defaulted
FROM audited r
LEFT JOIN account_map a ON a.site = r.site AND a.source_id = r.creator
LEFT JOIN account_map b ON b.site = r.site AND b.source_id = r.changed_by
LEFT JOIN account_map c ON c.site = r.site AND c.source_id = r.voided_by
