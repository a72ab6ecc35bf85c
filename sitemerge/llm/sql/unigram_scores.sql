-- The columns of language_model_scores that do not depend on the n-gram model.
WITH texts AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS n, doc_id,
        -- The CRC-32 of the id's digits: each byte, then seven more shifts. 3988292384 is its polynomial.
        coalesce(xor(4294967295, list_reduce(
            list_prepend(4294967295, flatten([[ord(c), 0, 0, 0, 0, 0, 0, 0] FOR c IN split(doc_id::VARCHAR, '')])),
            lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384)
        )) % 10 = 0, true) AS held_out,
        list_append(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ), 'the end') AS tokens
    FROM documents
),
tokens AS (SELECT n, doc_id, held_out, unnest(tokens) AS token FROM texts),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS seen, count(*) AS different FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, seen AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (seen + 0.1::DOUBLE * (different + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY n, doc_id, held_out, seen
