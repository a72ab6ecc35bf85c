-- The added contacts, as stored.
SELECT source_site AS site, source_id, id AS target_id,
       patient_related_to, patient_id, obs_group_id, first_name, last_name, uuid
FROM merged_patient_contact
WHERE source_id IS NOT NULL
