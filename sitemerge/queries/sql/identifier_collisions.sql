-- The tidied identifiers that several merged patients hold.
SELECT identifier_type, tidy AS identifier, count(DISTINCT patient_id) AS patients,
       count(DISTINCT patient_id) FILTER (source_id IS NULL) AS patients_before,
       min(patient_id) AS first_patient_id, max(patient_id) AS last_patient_id
FROM (
    SELECT *, translate(trim(identifier, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy
    FROM merged_patient_identifier
)
WHERE voided = 0 AND identifier_type IS NOT NULL AND tidy <> ''
GROUP BY identifier_type, tidy
HAVING patients > 1
