WITH {each table: given_$name AS (FROM $name)},
first_run AS MATERIALIZED (
    WITH {each table:
        $name AS (FROM given_$name WHERE site = 'central' OR coalesce(date_created < '2024-01-01 02:00:00', true))}
    FROM ({job shared/unified_rows})
)
FROM (
    -- A shared table is offered the rows of all shared tables; the merge takes from it only its own entities.
    WITH {each table:
        $name AS (
            FROM given_$name WHERE site <> 'central'
            UNION ALL BY NAME
            SELECT * EXCLUDE (id) FROM first_run
            WHERE if('$name' IN ('person_detail', 'staff', 'patient_record', 'child_record'), kind = entity, kind = '$name')
        )},
    folded_before AS (
        SELECT id AS old_id, survivor_id AS new_id FROM first_run WHERE kind = 'person' AND survivor_id IS NOT NULL
    ),
    {merged_database},
    {job shared/folds},
    reported (entity, row_id, column_name, old_id) AS (
        SELECT n.* FROM named n JOIN merged_rows r ON r.entity = n.entity AND r.id = n.row_id
        WHERE r.source_id IS NOT NULL AND n.old_id IS NOT NULL
        UNION ALL SELECT 'person', old_id, 'survivor', new_id FROM (FROM folded_before UNION ALL FROM folds)
        WHERE old_id <> new_id
    )
    SELECT entity, row_id, column_name, coalesce(new_id, old_id) AS person_id FROM reported LEFT JOIN folds USING (old_id)
)
