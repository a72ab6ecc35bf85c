-- The added appointment audits, as stored.
SELECT source_site AS site, source_id, id AS target_id,
       appointment_id, status, notes, creator, uuid
FROM merged_appointment_audit
WHERE source_id IS NOT NULL
