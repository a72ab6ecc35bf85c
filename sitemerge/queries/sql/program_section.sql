-- The verification counts of the section, per site.
SELECT site,
       (SELECT count(*) FROM site_patient_program r WHERE r.site = s.site) AS source_programs,
       (SELECT count(*) FROM site_patient_program r WHERE r.site = s.site
        AND r.uuid IN (SELECT uuid FROM merged_patient_program)) AS merged_programs,
       (SELECT count(*) FROM site_patient_identifier r WHERE r.site = s.site) AS source_identifiers,
       (SELECT count(*) FROM site_patient_identifier r WHERE r.site = s.site
        AND r.uuid IN (SELECT uuid FROM merged_patient_identifier)) AS merged_identifiers
FROM (SELECT site FROM site_patient_program UNION SELECT site FROM site_patient_identifier) s
