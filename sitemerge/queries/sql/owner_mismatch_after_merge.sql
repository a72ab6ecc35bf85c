-- The merged rows whose parent belongs to another patient.
SELECT * FROM (
    SELECT 'encounter' AS entity, c.id AS row_id, 'visit_id' AS column_name, p.id AS parent_id,
           c.patient_id AS owner_id, p.patient_id AS parent_owner_id, c.source_id IS NOT NULL AS added
    FROM merged_encounter c JOIN merged_visit p ON p.id = c.visit_id
    UNION ALL SELECT 'clinical_order', c.id, 'encounter_id', p.id, c.patient_id, p.patient_id, c.source_id IS NOT NULL
    FROM unlinked_clinical_order c JOIN merged_encounter p ON p.id = c.encounter_id
    UNION ALL SELECT 'obs', c.id, 'encounter_id', p.id, c.person_id, p.patient_id, c.source_id IS NOT NULL
    FROM unlinked_obs c JOIN merged_encounter p ON p.id = c.encounter_id
    UNION ALL SELECT 'obs', c.id, 'order_id', p.id, c.person_id, p.patient_id, c.source_id IS NOT NULL
    FROM unlinked_obs c JOIN unlinked_clinical_order p ON p.id = c.order_id
) WHERE owner_id <> parent_owner_id
