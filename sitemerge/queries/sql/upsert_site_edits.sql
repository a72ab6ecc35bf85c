-- Every visit in central after new ones were added and later edits carried over.
WITH newest AS (
    SELECT *, coalesce(greatest(date_created, date_changed, date_voided), '-infinity') AS version
    FROM site_visit
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY version DESC, site, id) = 1
),
updated AS (
    SELECT c.visit_id, 'updated' AS action, c.patient_id,
           s.visit_type_id, s.date_started, s.date_stopped, s.voided, s.date_changed, s.date_voided
    FROM central_visit c JOIN newest s ON s.uuid = c.uuid
    WHERE s.version > coalesce(greatest(c.date_created, c.date_changed, c.date_voided), '-infinity')
)
SELECT * FROM updated
UNION ALL
SELECT visit_id, if(source_id IS NULL, 'unchanged', 'inserted'), patient_id,
       visit_type_id, date_started, date_stopped, voided, date_changed, date_voided
FROM merged_visit ANTI JOIN updated USING (visit_id)
