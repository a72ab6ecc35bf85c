-- The entries of all id maps that are kept.
SELECT 'person' AS entity, site, source_id, target_id, source_uuid, NULL::VARCHAR AS merge_status FROM person_map
UNION ALL SELECT 'users', site, source_id, target_id, source_uuid, NULL FROM account_map
UNION ALL SELECT 'patient', *, NULL, 'merged' FROM patient_map
UNION ALL SELECT 'provider', *, 'merged_by_uuid' FROM provider_map
UNION ALL SELECT 'patient_program', *, 'merged_by_uuid' FROM patient_program_map
UNION ALL SELECT 'patient_identifier', *, 'merged_by_uuid' FROM patient_identifier_map
UNION ALL SELECT 'order_group', *, 'MIGRATED' FROM order_group_map
UNION ALL SELECT 'patient_appointment', *, 'migrated_by_uuid' FROM patient_appointment_map
UNION ALL SELECT 'visit', *, 'migrated_by_uuid' FROM visit_map
UNION ALL SELECT 'encounter', *, 'migrated_by_uuid' FROM encounter_map
UNION ALL SELECT 'clinical_order', *, 'migrated_by_uuid' FROM clinical_order_map
UNION ALL SELECT 'obs', *, 'migrated_by_uuid' FROM obs_map
UNION ALL SELECT 'relationship', *, 'migrated_by_uuid' FROM relationship_map
UNION ALL SELECT 'patient_contact', *, 'migrated_by_uuid' FROM patient_contact_map
