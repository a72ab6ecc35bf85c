-- One merge and its folds: all rows in one relation, with the columns that can bear on a later merge's result.
WITH {merged_database},
{job shared/folds},
wide AS (
    SELECT '' AS kind WHERE false UNION ALL {for entities: BY NAME SELECT '$name' AS kind, * FROM merged_$name}
)
SELECT kind, id, source_id AS added_from, site, entity, row_id, visit_id, encounter_id, patient_appointment_id, order_id,
       obs_id, uuid, origin_site, person_id2, identifier, identifier_type, source_system_uuid,
       own.new_id AS survivor_id, if(own.new_id IS NULL, voided, 1) AS voided,
       if(kind = 'person', id, coalesce(p.new_id, person_id)) AS person_id,
       if(kind = 'patient', id, coalesce(t.new_id, patient_id)) AS patient_id
FROM wide
LEFT JOIN (FROM folds WHERE old_id <> new_id) own ON own.old_id = if(kind IN ('person', 'patient'), id, NULL)
LEFT JOIN folds p ON p.old_id = person_id
LEFT JOIN folds t ON t.old_id = patient_id
