"""Tests for the built-in corpus jobs on sample tables, using reference SQL where possible and invariants otherwise."""

from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from sitemerge.llm import queries
from sitemerge.llm.expected import load_expected_sql
from sitemerge.llm.quality import judge_documents, learn_quality_rules
from tests.llm.support import run_sql, words
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    "job", [queries.url_verdicts, queries.near_duplicate_groups, queries.archived_pages]
)
def test_job_matches_reference_sql(spark, sample_extract, job):
    assert_rows_equal(
        job(spark, sample_extract),
        run_sql(load_expected_sql(job.__name__), sample_extract),
    )


def test_base_scores_match_reference_sql(spark, sample_extract):
    actual = sorted(queries.language_model_scores(spark, sample_extract).collect())
    expected = sorted(run_sql(load_expected_sql("unigram_scores"), sample_extract))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )


def test_base_quality_matches_reference_sql_and_verdicts_agree_with_labels(
    spark, sample_extract
):
    verdicts_df = queries.quality_verdicts(spark, sample_extract)
    assert_rows_equal(
        verdicts_df.drop("kept", "rule"),
        run_sql(load_expected_sql("base_quality"), sample_extract),
    )
    labelled_df = verdicts_df.join(
        queries.read_table(spark, sample_extract, "labels"), "doc_id"
    ).where("NOT base_failed")
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.99


def test_quality_rules_generalize_to_held_out_labels(spark, large_extract):
    docs_df, labels_df = (
        queries.read_table(spark, large_extract, name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.where("doc_id % 3 = 0"))
    held_out_df = judge_documents(
        docs_df.join(labels_df.where("doc_id % 3 = 1"), "doc_id"), rules
    ).where("NOT base_failed")
    pass_rates_df = (
        held_out_df.selectExpr("document.quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    pass_rate_by_label = dict(pass_rates_df.collect())
    assert pass_rate_by_label[1] > 0.9 and pass_rate_by_label[0] < 0.1


def test_neighbour_recall_is_at_least_90_percent(spark, sample_extract):
    embeddings = pq.read_table(f"{sample_extract}/embeddings.parquet")
    ids = embeddings["vec_id"].to_numpy()
    vectors = np.array(embeddings["embedding"].to_pylist())
    dot_products = np.where(ids[:, None] == ids, -np.inf, vectors @ vectors.T)
    nearest_ids = ids[np.argsort(-dot_products)[:, :20]]
    expected = {
        (ids[row], vec_id)
        for row in np.flatnonzero(ids % 20 == 0)
        for vec_id in nearest_ids[row]
    }
    actual = (
        queries.embedding_neighbours(spark, sample_extract)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(
        expected & set(map(tuple, actual))
    ) >= 0.9 * len(expected)


def test_cleaned_documents_share_no_original_60_word_ngrams(spark, sample_extract):
    def hash_ngrams(text):
        tokens = words(text)
        return {
            hash(tuple(tokens[start : start + 60])) for start in range(len(tokens) - 59)
        }

    originals = dict(
        queries.read_table(spark, sample_extract, "documents")[
            "doc_id", "text"
        ].collect()
    )
    seen = set()
    for row in (
        queries.repeated_passages(spark, sample_extract).orderBy("doc_id").collect()
    ):
        original = originals.pop(row.doc_id)
        assert not hash_ngrams(row.text) & hash_ngrams(original) & seen
        assert len(words(original)) - len(words(row.text)) == row.removed_words
        seen |= hash_ngrams(original)
    assert not originals


def test_mixed_corpus_matches_input_size_and_domain_weights(spark, sample_extract):
    input_tokens = sum(
        len(words(row.text)) + 1
        for row in queries.read_table(spark, sample_extract, "documents").collect()
    )
    sampled_rows = queries.mixed_corpus(spark, sample_extract).collect()
    for domain, share in (("curated", 0.6), ("web", 0.4)):
        sampled_tokens = sum(
            len(words(row.text)) + 1 for row in sampled_rows if row.domain == domain
        )
        assert sampled_tokens / input_tokens == pytest.approx(share, abs=0.03)


def test_conversations_without_quotations_preserve_order_and_text(
    spark, sample_extract
):
    formatted_df = queries.formatted_conversations(spark, sample_extract).selectExpr(
        "conv_id", "inline(messages)"
    )
    input_df = queries.read_table(spark, sample_extract, "conversations")
    assert_rows_equal(
        formatted_df["conv_id", "position", "role", "text"],
        input_df["conv_id", "turn", "role", "text"],
    )


def test_packed_pieces_reconstruct_documents_with_low_padding(spark, sample_extract):
    pieces = queries.packed_pieces(spark, sample_extract).toPandas()
    by_document = pieces.groupby("doc_id")
    assert (by_document.length.sum() == by_document.doc_tokens.max()).all()
    assert pieces.length.sum() / (2048 * pieces.sequence_id.nunique()) > 0.99

    tokenizer = Tokenizer.from_file(queries.get_default_tokenizer())
    texts = queries.read_table(spark, sample_extract, "documents")[
        "doc_id", "text"
    ].collect()
    token_ids = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for doc_id, text in texts
    }
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == crc32(
            np.array(
                token_ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
            )
        )
