WITH RECURSIVE turns AS (SELECT *, row_number() OVER (ORDER BY site, id) AS turn FROM candidate_patient_identifier),
all_keys AS (
    SELECT turn, id, unnest([1, 2, 3]) AS place, unnest(['uuid', 'number', 'patient_type']) AS name,
           unnest(['uuid ' || uuid, 'number ' || identifier_type || ' ' || identifier,
                   'patient ' || patient_id || ' ' || identifier_type]) AS value
    FROM (FROM turns UNION ALL BY NAME FROM central_patient_identifier)
),
{job shared/inserted_in_turn}
SELECT site, id AS source_id, target_id, clash_key, holder_id FROM turns LEFT JOIN added USING (turn) LEFT JOIN clashes USING (turn)
