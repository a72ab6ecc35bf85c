-- The added risk scores, as stored.
SELECT source_site AS site, source_id, id AS target_id,
       patient_id, source_system_uuid, risk_score, evaluation_date, payload, creator
FROM merged_risk_score
WHERE source_id IS NOT NULL
