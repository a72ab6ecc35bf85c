-- The clinical records of the sites and of the merged database, with what they say.
records (side, entity, site, id, owner, uuid, content, visit_id, encounter_id, order_id) AS (
    {for site merged:
        SELECT '$name', 'visit', site, id, patient_id, uuid,
               json_array(visit_type_id, date_started, date_stopped, indication_concept_id,
                          date_created, date_changed, voided, date_voided, void_reason), NULL, NULL, NULL
        FROM $name_visit
        UNION ALL
        SELECT '$name', 'encounter', site, id, patient_id, uuid,
               json_array(encounter_type, form_id, encounter_datetime,
                          date_created, date_changed, voided, date_voided, void_reason), visit_id, NULL, NULL
        FROM $name_encounter
        UNION ALL
        SELECT '$name', 'clinical_order', site, id, patient_id, uuid,
               json_array(order_type_id, concept_id, instructions, date_activated, auto_expire_date, date_stopped, urgency,
                          order_number, order_action, care_setting, fulfiller_status, drug_order,
                          date_created, voided, date_voided, void_reason), NULL, encounter_id, NULL
        FROM $name_clinical_order
        UNION ALL
        SELECT '$name', 'obs', site, id, person_id, uuid,
               json_array(concept_id, obs_datetime, value_coded, value_datetime, value_numeric, value_text, comments, status,
                          interpretation, date_created, voided, date_voided, void_reason), NULL, encounter_id, order_id
        FROM $name_obs
        UNION ALL
        SELECT '$name', 'patient_program', site, id, patient_id, uuid,
               json_array(program_id, date_enrolled, date_completed, outcome_concept_id,
                          date_created, date_changed, voided, date_voided, void_reason), NULL, NULL, NULL
        FROM $name_patient_program}
)
