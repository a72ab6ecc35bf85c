-- The added appointments, as stored.
SELECT source_site AS site, source_id, id AS target_id,
       patient_id, provider_id, related_appointment_id, start_date_time, status, date_honored, creator, uuid
FROM merged_patient_appointment
WHERE source_id IS NOT NULL
