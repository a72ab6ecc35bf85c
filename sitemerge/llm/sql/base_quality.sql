-- The columns of quality_verdicts that do not depend on the learned rules.
WITH texts AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS n, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
words AS (SELECT n, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT n, place, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w
        || ' ' || lead(word, 3) OVER w || ' ' || lead(word, 4) OVER w AS phrase
    FROM words WINDOW w AS (PARTITION BY n ORDER BY place)
),
repeated AS (SELECT n, place FROM windows QUALIFY count(phrase) OVER (PARTITION BY n, phrase) > 1),
covered AS (
    SELECT n, count(DISTINCT place) AS words FROM (SELECT n, unnest(range(place, place + 5)) AS place FROM repeated)
    GROUP BY n
)
SELECT doc_id,
    len(t.words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(c.words, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts t LEFT JOIN covered c USING (n)
