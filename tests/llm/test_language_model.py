"""Test the n-gram language model against a reference implementation based on in-memory counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitemerge.llm.language_model import (
    LanguageModel,
    elias_fano,
    score_documents,
    train_and_score,
    train_model,
)
from sitemerge.llm.language_model.trie import (
    CERTAIN,
    NEVER,
    DEQUANTISATION_TABLE,
    PrefixTree,
    Trie,
    encode_trie,
    quantise,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, words

END_TOKEN = "the end"


class ReferenceModel:
    def __init__(self, texts, order, quantiser=lambda probability: probability):
        self.order, self.stored = order, quantiser
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.ngrams(text)
            for start in range(order)
        )
        self.totals = Counter()
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def ngrams(self, text):
        tokens = [END_TOKEN] * (self.order - 1) + words(text) + [END_TOKEN]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, ngram):
        count = self.counts[ngram]
        total = self.totals[ngram[:-1]]
        if len(ngram) == 1:
            return (count + 0.1) / (total + 0.1 * (len(self.vocabulary) + 1))
        if not total:
            return self.probability(ngram[1:])
        estimated_types = 3 * total**0.7
        discounted_prob = self.stored(count / (total + estimated_types)) if count else 0
        return discounted_prob + self.stored(
            estimated_types / (total + estimated_types)
        ) * self.probability(ngram[1:])

    def score(self, text, order):
        return sum(
            math.log10(min(self.probability(ngram[-order:]), 1))
            for ngram in self.ngrams(text)
        )


def as_stored(probability):
    return DEQUANTISATION_TABLE[quantise(np.array([probability]))[0]]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**50) | st.integers(0, 40), min_size=1),
    st.lists(st.integers(0, 2**52)),
)
def test_elias_fano_round_trips_values_and_finds_successors(values, probes):
    values = np.sort(values)
    probes = np.sort(np.concatenate([values, values + 1, np.array(probes, np.int64)]))
    sequence = elias_fano.EliasFano(np.frombuffer(elias_fano.encode(values), np.uint8))
    assert sequence.at(np.arange(len(values))).tolist() == values.tolist()
    probes = probes[probes <= values[-1]]
    positions, is_exact_match = sequence.successor(probes)
    assert positions.tolist() == np.searchsorted(values, probes).tolist()
    assert is_exact_match.tolist() == np.isin(probes, values).tolist()


def test_elias_fano_encoding_stays_within_size_bound():
    values = np.sort(np.random.default_rng(1).integers(0, 10**9, 10**5))
    assert (
        8 * len(elias_fano.encode(values)) <= len(values) * (2 + math.log2(10**4)) + 256
    )


def test_trie_finds_exactly_the_indexed_ngrams_and_contexts():
    ngrams = np.random.default_rng(2).integers(0, 12, (300, 3))
    indexed = sorted(set(map(tuple, ngrams)))
    contexts = sorted({ngram[:2] for ngram in indexed})
    dummy_values = (
        DEQUANTISATION_TABLE[np.arange(len(rows)) % 200 + 9]
        for rows in (contexts, indexed)
    )
    encoded = encode_trie(PrefixTree(ngrams), *dummy_values)
    probes = list(np.ndindex(14, 14, 14))
    weights, probabilities = Trie(np.frombuffer(encoded, np.uint8)).look_up(
        np.array(probes)
    )
    assert weights.tolist() == [
        contexts.index(g[:2]) % 200 + 9 if g[:2] in contexts else CERTAIN
        for g in probes
    ]
    assert probabilities.tolist() == [
        indexed.index(ngram) % 200 + 9 if ngram in indexed else NEVER
        for ngram in probes
    ]


def test_smoothed_probabilities_sum_to_one_with_and_without_quantisation():
    texts = [
        " ".join(generate_words(random.Random(seed), 200, vocabulary=30))
        for seed in range(10)
    ]
    for model, tolerance in (
        (ReferenceModel(texts, 3), 1e-9),
        (ReferenceModel(texts, 3, as_stored), 0.03),
    ):
        for context in (
            (END_TOKEN, END_TOKEN),
            ("w1", "w1"),
            ("unseen", "w2"),
            ("w1", "unseen"),
        ):
            total = sum(
                model.probability((*context, word))
                for word in (*model.vocabulary, "unseen")
            )
            assert total == pytest.approx(1, abs=tolerance)


@pytest.mark.parametrize("order, chunk_bytes", [(3, 1 << 22), (4, 2000)])
def test_scores_match_reference_model_regardless_of_sharding(
    spark, tmp_path, order, chunk_bytes
):
    rng = random.Random(3)
    texts = [
        " ".join(generate_words(rng, rng.randrange(150), vocabulary=300))
        for _ in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(f"so very much {n} " * 9 for n in range(30)),
        " ".join(generate_words(rng, 9000)),
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, "w1 w2 unseen")]
    model_dir = str(tmp_path / "model")
    scored_df = train_and_score(
        documents(spark, rows),
        F.expr("doc_id % 4 != 0"),
        model_dir,
        order,
        chunk_bytes=chunk_bytes,
    )
    reference = ReferenceModel(
        [text for doc_id, text in rows if doc_id and doc_id % 4], order, as_stored
    )
    actual = scored_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        text = dict(rows)[row.doc_id]
        in_vocab_count = sum(
            (token,) in reference.counts for token in (*words(text), END_TOKEN)
        )
        assert row[1:5] == (
            not (row.doc_id or 0) % 4,
            len(words(text)) + 1,
            in_vocab_count,
            reference.totals[()],
        )
        assert (row.base_score, row.score) == pytest.approx(
            (reference.score(text, 1), reference.score(text, order))
        )


def test_saved_model_scores_held_out_text_higher_than_shuffled_text(spark, tmp_path):
    rng = random.Random(4)
    phrases = [generate_words(rng, 6) for _ in range(50)]
    texts = [sum(rng.choices(phrases, k=20), []) for _ in range(61)]
    train_model(documents(spark, enumerate(texts[1:])), str(tmp_path / "model"))
    held_out_df = documents(
        spark, [(1, texts[0]), (2, rng.sample(texts[0], len(texts[0])))]
    )
    model = LanguageModel.load(spark, str(tmp_path / "model"))
    original, shuffled = score_documents(held_out_df, model).orderBy("doc_id").collect()
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert (
        original.score > original.base_score > shuffled.score
        and 10 * original.perplexity < shuffled.perplexity
    )


@pytest.mark.parametrize("rows", [[], [(1, "never trained on")]])
def test_handles_empty_training_set(spark, tmp_path, rows):
    scored_df = train_and_score(
        documents(spark, rows), F.lit(False), str(tmp_path / "model")
    )
    assert scored_df.collect() == [(1, True, 4, 0, 0, 0.0, 0.0, 1.0)] * len(rows)
