-- The added orders, as stored.
SELECT source_site AS site, source_id, id AS target_id,
       patient_id, encounter_id, orderer, previous_order_id, order_group_id, concept_id, order_number,
       creator, uuid
FROM merged_clinical_order
WHERE source_id IS NOT NULL
