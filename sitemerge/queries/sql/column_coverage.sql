WITH needs (entity, needed_columns) AS (VALUES
    ('person', ['voided']),
    ('person_name', ['voided', 'person_id']),
    ('person_address', ['voided', 'person_id']),
    ('users', ['retired', 'system_id', 'person_id']),
    ('provider', ['retired']),
    ('provider_attribute', ['voided', 'provider_id']),
    ('patient', ['voided']),
    ('patient_program', ['patient_id']),
    ('patient_identifier', ['patient_id']),
    ('patient_appointment', ['patient_id']),
    ('appointment_provider', ['appointment_id', 'provider_id']),
    ('appointment_audit', ['appointment_id']),
    ('visit', ['patient_id']),
    ('visit_attribute', ['visit_id']),
    ('encounter', ['patient_id']),
    ('encounter_provider', ['encounter_id', 'provider_id']),
    ('clinical_order', ['patient_id', 'encounter_id']),
    ('order_group', ['patient_id', 'encounter_id']),
    ('obs', ['person_id']),
    ('relationship', ['person_a', 'person_b']),
    ('patient_contact', ['patient_related_to']),
    ('client_trace', ['client_id']),
    ('risk_score', ['patient_id']),
    ('lab_manifest', []),
    ('lab_manifest_order', ['manifest_id', 'order_id'])
),
counted AS (
    {for entities:
        SELECT '$name' AS entity, site, column_name, total_rows, filled_rows
        FROM (
            UNPIVOT (SELECT site, count(*) AS total_rows, count(COLUMNS(* EXCLUDE (site))) FROM all_$name GROUP BY site)
            ON COLUMNS(* EXCLUDE (site, total_rows)) INTO NAME column_name VALUE filled_rows
        )}
),
compared AS (
    SELECT counted.*, list_contains(needed_columns, column_name) AS needed,
           sum(filled_rows) OVER everywhere - filled_rows AS others_filled,
           sum(total_rows) OVER everywhere - total_rows AS other_rows
    FROM counted JOIN needs USING (entity)
    WHERE column_name NOT IN ('id', 'entity', 'row_id', 'obs_id', 'patient_appointment_id', 'origin_site', 'person_id2')
      AND entity || '.' || column_name NOT IN (
          'person.person_id', 'patient.patient_id', 'visit.visit_id', 'encounter.encounter_id', 'clinical_order.order_id')
    WINDOW everywhere AS (PARTITION BY entity, column_name)
)
SELECT entity, site, column_name, total_rows, filled_rows, needed,
       filled_rows = 0 AND if(needed, total_rows >= 10, total_rows * others_filled >= 10 * other_rows) AS suspect
FROM compared
WHERE needed OR filled_rows + others_filled > 0
