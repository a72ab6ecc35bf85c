-- The site rows that differ from the lowest central row with their uuid.
SELECT * FROM (
    SELECT 'visit' AS entity, s.site, s.id AS source_id, c.id AS central_id, concat_ws(',',
               if(s.date_started IS DISTINCT FROM c.date_started, 'date_started', NULL),
               if(s.date_stopped IS DISTINCT FROM c.date_stopped, 'date_stopped', NULL),
               if(s.visit_type_id IS DISTINCT FROM c.visit_type_id, 'visit_type_id', NULL),
               if(s.voided IS DISTINCT FROM c.voided, 'voided', NULL)) AS changed_columns
    FROM site_visit s JOIN central_visit c ON c.uuid = s.uuid
    UNION ALL
    SELECT 'encounter' AS entity, s.site, s.id AS source_id, c.id AS central_id, concat_ws(',',
               if(s.encounter_datetime IS DISTINCT FROM c.encounter_datetime, 'encounter_datetime', NULL),
               if(s.encounter_type IS DISTINCT FROM c.encounter_type, 'encounter_type', NULL),
               if(s.form_id IS DISTINCT FROM c.form_id, 'form_id', NULL),
               if(s.voided IS DISTINCT FROM c.voided, 'voided', NULL)) AS changed_columns
    FROM site_encounter s JOIN central_encounter c ON c.uuid = s.uuid
    UNION ALL
    SELECT 'patient_appointment' AS entity, s.site, s.id AS source_id, c.id AS central_id, concat_ws(',',
               if(s.start_date_time IS DISTINCT FROM c.start_date_time, 'start_date_time', NULL),
               if(s.status IS DISTINCT FROM c.status, 'status', NULL),
               if(s.voided IS DISTINCT FROM c.voided, 'voided', NULL)) AS changed_columns
    FROM site_patient_appointment s JOIN central_patient_appointment c ON c.uuid = s.uuid
    UNION ALL
    SELECT 'clinical_order' AS entity, s.site, s.id AS source_id, c.id AS central_id, concat_ws(',',
               if(s.concept_id IS DISTINCT FROM c.concept_id, 'concept_id', NULL),
               if(s.date_stopped IS DISTINCT FROM c.date_stopped, 'date_stopped', NULL),
               if(s.fulfiller_status IS DISTINCT FROM c.fulfiller_status, 'fulfiller_status', NULL),
               if(s.voided IS DISTINCT FROM c.voided, 'voided', NULL)) AS changed_columns
    FROM site_clinical_order s JOIN central_clinical_order c ON c.uuid = s.uuid
    UNION ALL
    SELECT 'obs' AS entity, s.site, s.id AS source_id, c.id AS central_id, concat_ws(',',
               if(s.concept_id IS DISTINCT FROM c.concept_id, 'concept_id', NULL),
               if(s.value_coded IS DISTINCT FROM c.value_coded, 'value_coded', NULL),
               if(s.value_datetime IS DISTINCT FROM c.value_datetime, 'value_datetime', NULL),
               if(s.value_numeric IS DISTINCT FROM c.value_numeric, 'value_numeric', NULL),
               if(s.value_text IS DISTINCT FROM c.value_text, 'value_text', NULL),
               if(s.voided IS DISTINCT FROM c.voided, 'voided', NULL)) AS changed_columns
    FROM site_obs s JOIN central_obs c ON c.uuid = s.uuid
)
QUALIFY row_number() OVER (PARTITION BY entity, site, source_id ORDER BY central_id) = 1 AND changed_columns <> ''
