"""Tests for the corpus pipeline on synthetic documents, with one injected case per stage."""

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from sitemerge.runtime.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    table,
    words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, texts, labels):
    rows = [
        (n, text, ["en", "de", None][n % 3], f"s{n % 2}", None) for n, text in texts
    ]
    table(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_words(rng, 150) for _ in range(90)]
    low_quality_texts = [
        [f"{word}$$$" for word in generate_words(rng, 150)] for _ in range(20)
    ]
    near_duplicate = apply_random_edits(rng, clean_texts[0], 1)
    partial_copy = ["mine"] + clean_texts[1][:70] + [f"own{n}" for n in range(99)]
    texts = list(
        enumerate(
            [
                *map(
                    " ".join,
                    [*clean_texts, partial_copy, near_duplicate, *low_quality_texts],
                ),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    data_dir = write_tables(
        spark, tmp_path, texts + texts[:3], [(n, int(n < 92)) for n in range(50, 105)]
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, results = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        results.append(docs_df.collect())
    filtered, deduplicated, trimmed, mixed, sequences = results

    assert sorted(row.doc_id for row in filtered) == sorted([0, 1, 2, *range(92)])
    assert sorted(row.doc_id for row in deduplicated) == list(range(91))
    assert {row.doc_id: words(row.text) for row in trimmed} == dict(
        enumerate([*clean_texts, partial_copy[:1] + partial_copy[71:]])
    )
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert set(mixed) < set(trimmed) and np.mean(
        [row.lang == "en" for row in mixed]
    ) == pytest.approx(2 / 3, abs=0.03)
    packed_ids = [
        piece.doc_id
        for sequence in sequences
        for piece in sequence.pieces
        if piece.start == 0
    ]
    assert sorted(packed_ids) == sorted(row.doc_id for row in mixed)


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_long_text_and_map_column(
    spark, tmp_path, name, stage
):
    long_text = " ".join(f"word{i}" for i in range(120_000))
    texts = [*enumerate([long_text, *EDGE_CASE_TEXTS]), (None, None), (4, "one")]
    input_df = table(
        spark, [(*text, None, None, None) for text in texts], SCHEMA
    ).selectExpr("*", "map('a', 'b') AS tags")
    result_df = stage(spark, input_df, write_tables(spark, tmp_path, [], []))
    if name == "packing":
        actual_ids = [
            piece.doc_id
            for sequence in result_df.collect()
            for piece in sequence.pieces
            if piece.start == 0
        ]
    else:
        assert result_df.columns == input_df.columns
        actual_ids = [
            row.doc_id
            for row in result_df.collect()
            if (row.doc_id, row.text) in texts and row.tags == {"a": "b"}
        ]
    expected_rows = {"quality_rules": texts[:1], "jaccard_join": texts[:-1]}.get(
        name, texts
    )
    assert Counter(actual_ids) == Counter(doc_id for doc_id, _ in expected_rows)
