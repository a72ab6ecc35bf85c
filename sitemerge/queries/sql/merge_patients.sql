-- The patient map, with columns of each target.
SELECT m.site, m.source_id, m.target_id, p.source_id IS NOT NULL AS added, p.creator, p.allergy_status
FROM patient_map m JOIN merged_patient p ON p.id = m.target_id
