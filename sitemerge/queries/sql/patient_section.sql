-- The verification counts of the section, per site.
SELECT site,
       (SELECT count(*) FROM site_patient r WHERE r.site = s.site) AS source_patients,
       (SELECT count(*) FROM patient_map r WHERE r.site = s.site) AS merged_patients,
       (SELECT count(*) FROM site_patient r ANTI JOIN patient_map m ON m.site = r.site AND m.source_id = r.id
        WHERE r.site = s.site) AS unmerged_patients
FROM (SELECT DISTINCT site FROM site_patient) s
