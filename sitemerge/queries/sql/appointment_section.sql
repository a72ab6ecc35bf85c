-- The verification counts of the section, per site.
SELECT site,
       (SELECT count(*) FROM site_patient_appointment r WHERE r.site = s.site) AS source_appointments,
       (SELECT count(*) FROM patient_appointment_map r WHERE r.site = s.site) AS migrated_appointments,
       (SELECT count(*) FROM site_patient_appointment r ANTI JOIN patient_appointment_map m ON m.site = r.site AND m.source_id = r.id
        WHERE r.site = s.site) AS unmigrated_appointments,
       (SELECT count(*) FROM site_appointment_provider r WHERE r.site = s.site) AS source_providers,
       (SELECT count(*) FROM patient_appointment_map m JOIN merged_appointment_provider c ON c.appointment_id = m.target_id
        WHERE m.site = s.site) AS migrated_providers,
       (SELECT count(*) FROM site_appointment_audit r WHERE r.site = s.site) AS source_audits,
       (SELECT count(*) FROM patient_appointment_map m JOIN merged_appointment_audit c ON c.appointment_id = m.target_id
        WHERE m.site = s.site) AS migrated_audits
FROM (SELECT site FROM site_patient_appointment UNION SELECT site FROM site_appointment_provider UNION
      SELECT site FROM site_appointment_audit) s
