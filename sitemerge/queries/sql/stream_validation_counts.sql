-- Each site patient's encounter count, graded against central's.
SELECT *, dest_count - source_count AS discrepancy,
       ['✗ Missing in destination', '✓ Match', '⚠ Extra in destination'][sign(dest_count - source_count) + 2] AS status
FROM (
    SELECT s.site, s.patient_id, count(*) AS source_count,
           (SELECT count(*) FROM central_encounter c WHERE c.patient_id = m.target_id) AS dest_count
    FROM site_encounter s LEFT JOIN given_person_map m ON m.site = s.site AND m.source_id = s.patient_id
    GROUP BY s.site, s.patient_id, m.target_id
)
