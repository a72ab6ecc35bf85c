WITH RECURSIVE texts AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS n, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
words AS (SELECT n, len(words) AS total, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
shingles AS (
    SELECT DISTINCT n, shingle FROM (
        SELECT n, place, total,
            concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
        FROM words WINDOW w AS (PARTITION BY n ORDER BY place)
    ) WHERE place = 0 OR place + 4 <= total
),
sizes AS (SELECT n, count(*) AS size FROM shingles GROUP BY n),
shared AS (SELECT a.n AS a, b.n AS b, count(*) AS size FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared s JOIN sizes x ON x.n = a JOIN sizes y ON y.n = b
    WHERE 100 * s.size >= 85 * (x.size + y.size - s.size)
),
reached (n, doc_id) AS (SELECT n, doc_id FROM texts UNION SELECT b, doc_id FROM reached JOIN links ON a = n)
SELECT t.doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM texts t
LEFT JOIN sizes USING (n)
JOIN (SELECT n, min(doc_id) AS component_id FROM reached GROUP BY n) USING (n)
