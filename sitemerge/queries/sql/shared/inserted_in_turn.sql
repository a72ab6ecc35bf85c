-- Inserts the turns that share a key with another one by one, keeping a list of the keys that are held.
-- all_keys has each key of each row; those of central have no turn.
contenders AS (
    SELECT turn, list(value) AS wanted, row_number() OVER (ORDER BY turn) AS step
    FROM (
        SELECT turn, value, count(*) OVER alike AS claims, bool_or(turn IS NULL) OVER alike AS in_central
        FROM all_keys WHERE value IS NOT NULL WINDOW alike AS (PARTITION BY value)
    )
    WHERE turn IS NOT NULL AND claims > 1
    GROUP BY turn HAVING NOT bool_or(in_central)
),
inserts (step, turn, stopped, held) AS (
    SELECT 0::BIGINT, 0::BIGINT, false, []::VARCHAR[]
    UNION ALL
    SELECT c.step, c.turn, list_has_any(held, wanted), if(list_has_any(held, wanted), held, held || wanted)
    FROM inserts i JOIN contenders c ON c.step = i.step + 1
),
added AS (
    SELECT turn, (SELECT coalesce(max(id), 0) FROM all_keys WHERE turn IS NULL) + row_number() OVER (ORDER BY turn) AS target_id
    FROM turns
    WHERE turn NOT IN (SELECT turn FROM inserts WHERE stopped)
      AND turn NOT IN (SELECT k.turn FROM all_keys k JOIN all_keys c USING (value) WHERE c.turn IS NULL AND k.turn > 0)
),
holders AS (
    SELECT value, coalesce(turn, 0) AS since, coalesce(target_id, id) AS holder_id
    FROM all_keys LEFT JOIN added USING (turn) WHERE turn IS NULL OR target_id IS NOT NULL
),
clashes AS (
    SELECT turn, name AS clash_key, holder_id FROM all_keys JOIN holders USING (value) WHERE since < turn
    QUALIFY row_number() OVER (PARTITION BY turn ORDER BY place, holder_id) = 1
)
