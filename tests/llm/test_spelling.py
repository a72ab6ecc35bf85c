"""Tests for spelling variant detection against a brute-force pairwise comparison. All words are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sitemerge.llm import queries
from sitemerge.llm.spelling import (
    count_words,
    group_variants,
    letter_runs,
    respell_documents,
)
from sitemerge.llm.spelling.blocks import BLOCK, assign_words_to_blocks
from sitemerge.operators.frames import union_all
from tests.llm.support import EDGE_CASE_TEXTS, documents, table
from tests.support import assert_rows_equal, settings

SCHEMA = "word string, n long"


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def find_neighbours_brute_force(counts):
    return {
        word: {other for other in counts if is_one_edit_apart(word, other)}
        for word in counts
    }


def find_neighbours_by_wildcards(counts):
    """Find words one edit apart in larger vocabularies by grouping on the prefix and suffix around each code point."""
    words_by_pattern = defaultdict(set)
    neighbours = {word: set() for word in counts}
    for word in counts:
        for i in range(len(word)):
            words_by_pattern[word[:i], word[i + 1 :]].add(word)
    for (prefix, suffix), matches in words_by_pattern.items():
        matches |= {prefix + suffix} & counts.keys()
        for word in matches:
            neighbours[word] |= matches - {word}
    return neighbours


def reference_variants(counts, neighbours, dominance=10):
    corrections = {}
    for word, n in counts.items():
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        corrections[word] = (
            best if best is not None and counts[best] >= dominance * n else None
        )
    for word, n in counts.items():
        root = word
        while corrections[root] is not None:
            root = corrections[root]
        yield word, corrections[word], root, n, len(neighbours[word]), counts.get(
            corrections[word]
        )


def reference_tokenize(text):
    return [
        token.encode().lower().decode()
        for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def reference_vocabulary(tokens):
    return {word: n for word, n in Counter(tokens).items() if len(word) >= 7 and n >= 2}


@pytest.mark.parametrize("block_words, batch_rows", [(4, 50), (128, 10_000)])
def test_dense_variant_groups_match_brute_force(spark, block_words, batch_rows):
    rng = random.Random(block_words)
    words = {"".join(rng.choices("aab😀", k=rng.randrange(9))) for _ in range(1200)}
    words |= {f"sign{chr(0x4E00 + offset)}s" for offset in range(150)} | {
        "signs",
        "sign\uffffs",
        "sign\0s",
        "\0",
    }
    counts = {word: rng.choice([1, 1, 10, 10, 99, 100, 1000]) for word in sorted(words)}
    neighbours = find_neighbours_brute_force(counts)
    assert neighbours == find_neighbours_by_wildcards(counts)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        variants_df = group_variants(
            table(spark, counts.items(), SCHEMA), block_words=block_words
        )
        assert_rows_equal(variants_df, reference_variants(counts, neighbours))


def test_handles_chains_ties_invalid_rows_and_very_long_words(spark):
    long_word = "ab" * 150_000
    rows = [
        ("colour", 300),
        ("color", 30),
        ("colr", 2),
        ("colr", 1),
        ("bat", 1),
        ("cat", 10),
        ("bit", 10),
    ]
    rows += [
        (long_word, 20),
        (long_word[:777] + long_word[778:], 2),
        (None, 5),
        ("colours", None),
        ("clour", 0),
        ("huge", 2**62),
    ]
    assert_rows_equal(
        group_variants(table(spark, rows, SCHEMA)),
        [
            ("colour", None, "colour", 300, 1, None),
            ("color", "colour", "colour", 30, 2, 300),
            ("colr", "color", "colour", 3, 1, 30),
            ("bat", "bit", "bit", 1, 2, 10),
            ("cat", None, "cat", 10, 1, None),
            ("bit", None, "bit", 10, 1, None),
            (long_word, None, long_word, 20, 1, None),
            (long_word[:777] + long_word[778:], long_word, long_word, 2, 1, 20),
            ("huge", None, "huge", 2**62, 0, None),
        ],
    )


def test_common_prefix_does_not_create_oversized_blocks(spark):
    words_df = spark.range(6000).selectExpr(
        "'international' || lpad(string(id * 7), 5, '0') AS word", "id AS n"
    )
    sizes_df = (
        union_all(assign_words_to_blocks(words_df, block_words=32))
        .filter("NOT crowded")
        .groupBy(*BLOCK)
        .count()
    )
    assert sizes_df.agg({"count": "max"}).first()[0] <= 32


def test_tokenizer_extracts_whole_letter_runs_and_lowercases_only_ascii(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉLÉPHANT Éléphant éléphant, sixsix9sevense",
        "Überlang" * 30_000,
        "ÉLÉPHANTs-x×y÷zzzĀ",
    ]
    rows = [*enumerate(texts * 2), (None, "nameless nameless"), (0, "onlyonce")]
    expected = reference_vocabulary(
        token for _, text in rows for token in reference_tokenize(text)
    )
    assert_rows_equal(
        count_words(letter_runs(documents(spark, rows))), expected.items()
    )


def test_respelling_matches_regex_substitution_and_preserves_other_data(spark):
    roots = {
        "recieved": "received",
        "éléphnat": "éléphant",
        "acommodate": "accommodate",
    }

    def respell_match(match):
        token = match[0].encode()
        root = roots.get(token.lower().decode(), "").encode()
        replacement = (
            root.upper()
            if token.isupper()
            else root.capitalize() if token[:1].isupper() else root
        )
        return replacement.decode() or match[0]

    rng = random.Random(3)
    parts = [
        *roots,
        "Recieved",
        "RECIEVED",
        "reCIEVED",
        "éLéPHNAT",
        "Ordinary",
        "un",
        *" ,\n1😀" * 3,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "recieved",
        *("".join(rng.choices(parts, k=size)) for size in [*range(60), 200_000]),
    ]
    rows = [
        *enumerate(texts * 2),
        (None, "Acommodate"),
        (None, "Acommodate"),
        (0, "it was RECIEVED."),
    ]
    edge_case_variants = [
        ("recieved", "relieved"),
        ("ordinary", "ordinary"),
        ("ordinary", None),
        (None, "nothing"),
    ]
    variants_df = table(
        spark, [*roots.items(), *edge_case_variants], "word string, root string"
    )
    input_df = documents(spark, rows).withColumns(
        {"edits": F.expr("map(1, 2)"), "digest": F.lit(3)}
    )
    result_df = respell_documents(input_df, variants_df)
    assert result_df.dtypes == input_df.dtypes
    expected = [
        (doc_id, text and re.sub("[A-Za-zÀ-ÿ]+", respell_match, text), 3)
        for doc_id, text in rows
    ]
    assert_rows_equal(result_df.select("doc_id", "text", "digest"), expected)
    assert respell_documents(documents(spark, []), variants_df).isEmpty()


def test_respelling_uses_corpus_word_frequencies(spark, tmp_path):
    rows = [(1, "received " * 20), (2, "Receved, not receved."), (3, None)]
    documents(spark, rows).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [(*rows[0], 180), (2, "Received, not received.", 23), (3, None, None)]
    assert_rows_equal(queries.respelt_documents(spark, str(tmp_path)), expected)


def test_handles_empty_input_and_rejects_dominance_that_allows_cycles(spark):
    empty_df = count_words(letter_runs(documents(spark, [])))
    assert group_variants(empty_df).isEmpty()
    with pytest.raises(ValueError, match="dominance"):
        group_variants(empty_df, dominance=1)


def test_sample_document_variants_match_reference(spark, sample_extract):
    texts = (
        queries.read_table(spark, sample_extract, "documents")
        .toArrow()["text"]
        .to_pylist()
    )
    counts = reference_vocabulary(
        token for text in texts for token in reference_tokenize(text)
    )
    assert_rows_equal(
        queries.spelling_variants(spark, sample_extract),
        reference_variants(counts, find_neighbours_by_wildcards(counts)),
    )
