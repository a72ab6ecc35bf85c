"""Tests for sequence packing: lossless token round trips, and the cutting-stock solver against known optima."""

import random
from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sitemerge.llm.packing import assemble_sequences, pack_documents
from sitemerge.llm.packing.cutting_stock import (
    find_best_patterns,
    round_patterns,
    solve_relaxation,
)
from sitemerge.llm.packing.tokenizing import Encoder
from sitemerge.llm.queries import get_default_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import assert_rows_equal, to_multiset

FRAGMENTS = [
    *"   \n\t\u00a0\u2003\x85aéÀí×ж漢😀.,'-",
    "The",
    "'s",
    "12",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (
        Path(get_default_tokenizer())
        .with_name(request.param)
        .read_text(encoding="utf-8")
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_knapsack_finds_highest_value_pattern_containing_each_size():
    sizes = np.array([3, 5, 7, 11])
    patterns = np.array(
        [counts for counts in product(range(9), repeat=4) if sizes @ counts <= 25]
    )
    for prices in np.random.default_rng(1).uniform(-0.3, 1, (50, 4)) * sizes:
        best_patterns = find_best_patterns(sizes, prices, 25)
        assert (best_patterns @ sizes <= 25).all() and best_patterns.diagonal().all()
        assert best_patterns @ prices == pytest.approx(
            [(patterns[counts > 0] @ prices).max() for counts in patterns.T]
        )


def test_solver_reaches_known_optimum_on_textbook_instance():
    """The instance is from Chvátal's Linear Programming, chapter 13."""
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, pattern_counts = solve_relaxation(sizes, demand, 100, gap=1e-9)
    assert pattern_counts.sum() == pytest.approx(
        452.25
    ) and pattern_counts @ patterns == pytest.approx(demand)
    rounded = list(round_patterns(patterns, pattern_counts, demand))
    assert (
        sum(pattern * count for pattern, count in rounded).tolist() == demand.tolist()
    )
    assert sum(count for _, count in rounded) <= 452 + len(sizes)


def assert_round_trip(pieces, rows, sequence_length):
    """Assert that each token is in exactly one piece and sequences have no gaps. Return the padding ratio."""
    tokenizer = Tokenizer.from_file(get_default_tokenizer())
    by_sequence = defaultdict(list)
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for doc_id, text in rows
    ]
    packed_tokens = []
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert piece.length == len(ids) > 0 and piece.offset == len(
            by_sequence[piece.sequence_id]
        )
        by_sequence[piece.sequence_id] += ids
        packed_tokens += [
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        ]
    assert_rows_equal(
        packed_tokens,
        [
            (doc_id, len(ids), *token)
            for doc_id, ids in encoded
            for token in enumerate(ids)
        ],
    )
    assert (
        sorted(by_sequence) == list(range(len(by_sequence)))
        and max(map(len, by_sequence.values())) <= sequence_length
    )
    return 1 - len(packed_tokens) / (sequence_length * len(by_sequence))


def make_mixed_rows():
    rng = random.Random(2)
    texts = [
        " ".join(generate_words(rng, int(rng.lognormvariate(3, 1)))) for _ in range(800)
    ]
    return [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "long " * 30_000]),
        (0, texts[0]),
        (1, "same id"),
        (None, "no id"),
    ]


@pytest.mark.parametrize("length", [128, 515])
def test_packs_each_token_once_with_low_padding(spark, length):
    pieces = pack_documents(
        documents(spark, make_mixed_rows()), get_default_tokenizer(), length
    ).collect()
    assert assert_round_trip(pieces, make_mixed_rows(), length) < 0.01


def test_packing_without_extra_splits_has_low_padding_and_is_independent_of_partitioning(
    spark,
):
    rows = make_mixed_rows()
    pieces = pack_documents(
        documents(spark, rows), get_default_tokenizer(), 64, max_padding=1
    ).collect()
    assert assert_round_trip(pieces, rows, 64) < 0.02 and all(
        piece.start % 64 == 0 for piece in pieces
    )
    assert to_multiset(pieces) == to_multiset(
        pack_documents(
            documents(spark, rows[::-1], 5), get_default_tokenizer(), 64, max_padding=1
        )
    )


def test_packs_duplicate_rows_without_padding_when_no_pattern_fits_well(spark):
    rows = [(7, " a" * 8)] * 12_000
    assert (
        assert_round_trip(
            pack_documents(
                documents(spark, rows), get_default_tokenizer(), 16
            ).collect(),
            rows,
            16,
        )
        == 0
    )


def test_packing_with_many_duplicates_is_independent_of_partitioning(spark):
    rows = [(7, " a" * 8)] * 12_000 + make_mixed_rows()[:300]
    input_df, reordered_df = (
        documents(spark, *layout) for layout in ((rows, 2), (rows[::-1], 5))
    )
    assert_rows_equal(
        pack_documents(input_df, get_default_tokenizer(), 32),
        pack_documents(reordered_df, get_default_tokenizer(), 32),
    )


def test_solver_logs_and_still_meets_demand_at_pricing_limit(caplog):
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, pattern_counts = solve_relaxation(sizes, demand, 100, max_pricings=1)
    assert (
        pattern_counts @ patterns == pytest.approx(demand)
        and "is left after 1 pricings" in caplog.text
    )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    schema = "doc_id long, start long, length long, sequence_id long, offset long, ids binary"
    rows = [(2, 0, 0, 2, [7]), (1, 0, 0, 0, [5, 6]), (None, 0, 1, 0, [8, 9])]
    pieces = [
        (doc_id, start, len(ids), *position, np.array(ids, "<u4").tobytes())
        for doc_id, start, *position, ids in rows
    ]
    sequences = sorted(
        assemble_sequences(
            spark.createDataFrame(pieces, schema), 6, pad_id=300
        ).collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in sequences] == [
        [5, 6, 7, 300, 300, 300],
        [8, 9],
    ]
    assert [piece.doc_id for piece in sequences[0].pieces] == [1, 2]


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(
        pack_documents(documents(spark, []), get_default_tokenizer())
    ).isEmpty()
