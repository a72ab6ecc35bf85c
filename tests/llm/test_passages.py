"""Tests for repeated passage detection, using injected duplicates and brute-force chaining and alignment."""

import random
from functools import cache
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitemerge.llm.passages import (
    PassageRules,
    cut_passages,
    find_passages,
    remove_repeated_passages,
)
from sitemerge.llm.passages.alignment import (
    Alignment,
    Match,
    find_best_passage,
    edit_distance,
)
from sitemerge.llm.passages.chains import compute_chain_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    words,
)
from tests.support import assert_rows_equal


def make_unique_words(prefix, count):
    return [f"{prefix}{i}" for i in range(count)]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.builds(Match, st.integers(0, 99), st.integers(0, 99), st.integers(1, 12)),
        max_size=25,
    )
)
def test_chain_scores_match_quadratic_recurrence(matches):
    @cache
    def best_score(match):
        gaps = {
            other: (
                match.start - other.start - other.length,
                match.source - other.source - other.length,
            )
            for other in matches
        }
        return match.length + max(
            [
                0,
                *(
                    best_score(other) - 0.25 * sum(gap)
                    for other, gap in gaps.items()
                    if min(gap) >= 0
                ),
            ]
        )

    assert compute_chain_scores(matches, 0.25)[0] == [
        best_score(match) for match in matches
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=9), st.lists(st.integers(0, 2), max_size=9))
def test_edit_distance_matches_recursive_definition(left, right):
    @cache
    def distance(i, j):
        if not i or not j:
            return i + j
        return min(
            distance(i - 1, j) + 1,
            distance(i, j - 1) + 1,
            distance(i - 1, j - 1) + (left[-i] != right[-j]),
        )

    assert edit_distance(left, right) == distance(len(left), len(right))


@pytest.mark.parametrize("chunk_bytes", [1500, 1 << 22])
def test_finds_injected_passages_with_exact_word_offsets(spark, chunk_bytes):
    passage = generate_words(random.Random(1), 120)
    fuzzy_copy = [
        *passage[:20],
        "changed",
        *passage[21:50],
        "added",
        *passage[50:75],
        *passage[76:112],
        "x",
        *passage[113:],
    ]
    rows = [
        (10, make_unique_words("a", 30) + passage + make_unique_words("b", 30)),
        (11, make_unique_words("c", 7) + [word.upper() for word in passage]),
        (12, make_unique_words("d", 40) + fuzzy_copy + make_unique_words("e", 5)),
        (13, passage[30:80] + make_unique_words("f", 60)),
        (14, make_unique_words("g", 60) + passage[30:79]),
        (15, passage[:55] + make_unique_words("h", 25) + passage[55:]),
        (16, passage[60:] + make_unique_words("i", 3) + passage[:60]),
        (17, make_unique_words("j", 70) * 2),
        (18, ["na"] * 90),
        (19, ["hey"] + ["na"] * 80),
        (None, passage),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    passages_df = find_passages(
        documents(spark, [*rows, *rows[:2]][::-1]), chunk_bytes=chunk_bytes
    )
    assert_rows_equal(
        passages_df.select("doc_id", "start_word", "end_word", "source_id", "identity"),
        [
            (11, 7, 127, 10, 1.0),
            (12, 40, 160, 10, 1 - 4 / 120),
            (13, 0, 50, 10, 1.0),
            (15, 0, 55, 10, 1.0),
            (15, 80, 145, 10, 1.0),
            (16, 0, 60, 10, 1.0),
            (16, 63, 123, 10, 1.0),
            (19, 1, 81, 18, 1.0),
        ],
    )


def test_passages_cover_all_long_exact_repeats_and_no_unique_text(spark):
    rng, rules = random.Random(2), PassageRules()
    shared_words = generate_words(rng, 600)
    texts = []
    for i in range(150):
        start = rng.randrange(500)
        texts.append(
            make_unique_words(f"a{i}-", 20)
            + shared_words[start : start + rng.randrange(10, 100)]
            + [f"z{i}"]
        )
    passages = find_passages(
        documents(spark, enumerate(texts)), chunk_bytes=4000
    ).collect()
    covered = {
        (row.doc_id, pos)
        for row in passages
        for pos in range(row.start_word, row.end_word)
    }

    window_size = rules.min_words
    seen = set()
    repeated = set()
    for doc_id, text in enumerate(texts):
        windows = [
            tuple(text[start : start + window_size])
            for start in range(len(text) - window_size + 1)
        ]
        starts = [start for start, window in enumerate(windows) if window in seen]
        repeated |= {
            (doc_id, pos)
            for start in starts
            for pos in range(start, start + window_size)
        }
        seen.update(windows)
    assert len(repeated) > 1000 and repeated <= covered
    assert all(texts[doc_id][pos].startswith("w") for doc_id, pos in covered)


@pytest.mark.parametrize("chunk_bytes", [4000, 1 << 22])
def test_finds_full_exact_repeat_when_substring_occurs_earlier(spark, chunk_bytes):
    texts = [["na"] * 50, ["na"] * 90]
    expected = [(1, 0, 90, 1.0)]
    for length, margin in [(51, 1), (53, 2), (57, 4), (70, 2)] * 6:
        passage = make_unique_words(f"p{len(texts)}-", length)
        texts += [passage[margin:-margin], passage, ["own"] + passage]
        expected.append((len(texts) - 1, 1, 1 + length, 1.0))
    passages_df = find_passages(
        documents(spark, enumerate(texts)), chunk_bytes=chunk_bytes
    ).filter("doc_id % 3 = 1")
    assert_rows_equal(
        passages_df.select("doc_id", "start_word", "end_word", "identity"), expected
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(0, 3), max_size=9), st.lists(st.integers(0, 3), max_size=9))
def test_best_passage_matches_exhaustive_search_over_end_positions(
    text_suffix, source_suffix
):
    rules = PassageRules(min_words=12, min_identity=0.7)
    text = [9] * 8 + text_suffix
    source = [9] * 8 + source_suffix
    ends = [
        (i + 1, j + 1)
        for i, word in enumerate(text)
        for j, source_word in enumerate(source)
        if word == source_word
    ]
    costs = [
        (end, edit_distance(text[:end], source[:source_end]))
        for end, source_end in ends
    ]
    scores = [
        end - 2 * edits
        for end, edits in costs
        if end >= rules.min_words and rules.allows(edits, end)
    ]
    actual = find_best_passage(Alignment(0, 8, 0, 8, 0), text, source, rules, 9)
    assert (actual and actual.end - 2 * actual.edits) == max(scores, default=None)


def test_finds_all_short_passages_down_to_min_identity(spark):
    rng = random.Random(4)
    texts = []
    injected_lengths = {}
    for length in (50, 55, 60, 80, 100):
        for edits in (length // 10, length * 3 // 20, length // 5):
            evenly_spaced = [length * (i + 1) // (edits + 1) for i in range(edits)]
            for edit_positions in (
                evenly_spaced,
                *(rng.sample(range(1, length - 1), edits) for _ in range(7)),
            ):
                source_id = len(texts)
                copy = make_unique_words(f"p{source_id}-", length)
                source = list(copy)
                for pos in sorted(edit_positions, reverse=True):
                    source[pos : pos + 1] = rng.choice(
                        [["other"], [], ["other", copy[pos]]][: 1 + source_id % 4]
                    )
                texts += [
                    source,
                    make_unique_words(f"a{source_id}-", 20)
                    + copy
                    + make_unique_words(f"b{source_id}-", 20),
                ]
                injected_lengths[source_id + 1] = length
    passages = find_passages(
        documents(spark, enumerate(texts)), chunk_bytes=20_000
    ).collect()
    assert {row.doc_id for row in passages} == set(injected_lengths)
    for row in passages:
        assert row.source_id == row.doc_id - 1 and row.identity >= 0.8
        assert (
            20 <= row.start_word <= row.end_word - 50
            and row.end_word <= 20 + injected_lengths[row.doc_id]
        )


def test_finds_fuzzy_passage_when_each_seed_first_occurs_elsewhere(spark):
    passage = make_unique_words("p", 60)
    at_min_identity, below_min_identity = (
        [
            replacement if pos in range(3, 4 * edits, 4) else word
            for pos, word in enumerate(passage)
        ]
        for replacement, edits in (("x", 12), ("y", 13))
    )
    texts = [passage[:35], passage[25:], passage, below_min_identity, at_min_identity]
    passages_df = find_passages(documents(spark, enumerate(texts))).filter("doc_id > 2")
    assert_rows_equal(
        passages_df.select("doc_id", "start_word", "end_word", "source_id", "identity"),
        [(4, 0, 60, 2, 0.8)],
    )


def test_aligns_across_wide_gap_only_when_min_identity_is_met(spark):
    texts, expected = [], []
    for flank_length, gap in [(45, 15), (45, 18), (45, 22), (45, 23), (49, 24)]:
        passage = make_unique_words(f"p{len(texts)}-", 2 * flank_length + gap)
        texts += [
            passage,
            passage[:flank_length]
            + make_unique_words(f"own{len(texts)}-", gap)
            + passage[-flank_length:],
        ]
        if 5 * gap <= len(passage):
            expected.append((len(texts) - 1, 0, len(passage), 1 - gap / len(passage)))
    passages_df = find_passages(documents(spark, enumerate(texts)))
    assert_rows_equal(
        passages_df.select("doc_id", "start_word", "end_word", "identity"), expected
    )


def test_template_of_common_lines_matches_source_containing_all_lines(spark):
    lines = [make_unique_words(f"line{i}-", 14) for i in range(4)]
    texts = [
        make_unique_words(f"a{n}-", 30) + lines[n % 4] + make_unique_words(f"b{n}-", 30)
        for n in range(200)
    ]
    texts += [
        [word for line in lines for word in (*line, f"{name}{line[0]}", name)]
        for name in ("Ann", "Bob")
    ]
    passages_df = find_passages(documents(spark, enumerate(texts)), chunk_bytes=20_000)
    assert_rows_equal(
        passages_df.select("doc_id", "start_word", "end_word", "source_id"),
        [(201, 0, 62, 200)],
    )


def brute_force_alignments(text, source, rules):
    """Yield every (start, end) span of the text that aligns with part of the source, using a full DP table per start."""
    match_matrix = np.array(text)[:, None] == np.array(source)
    offsets = np.arange(len(source) + 1, dtype=np.int16)
    starts = np.arange(max(len(text) - rules.min_words + 1, 0))
    unreachable_cost = len(text)
    dp_rows = np.full((len(starts), len(offsets)), unreachable_cost, np.int16)
    for pos, matches in enumerate(match_matrix):
        edits, lengths = (
            dp_rows[:, :-1][:, matches].min(axis=1, initial=unreachable_cost),
            pos + 1 - starts,
        )
        yield from (
            (start, pos + 1)
            for start in starts[
                (lengths >= rules.min_words) & rules.allows(edits, lengths)
            ]
        )
        dp_rows[:, 1:] = np.minimum(dp_rows[:, 1:] + 1, dp_rows[:, :-1] + ~matches)
        dp_rows[pos : pos + 1, 1:] = np.where(matches, 0, unreachable_cost)
        dp_rows = np.minimum.accumulate(dp_rows - offsets, axis=1) + offsets


def test_fuzzy_passages_agree_with_all_pairs_alignment(spark):
    """The texts are derived from a few originals by repeated copying, so most of their seeds are common."""
    rng = random.Random(1)
    rules = PassageRules()
    texts = []
    lines = [generate_words(rng, length) for length in (9, 14, 22)]
    for i in range(150):
        original = (
            rng.choice(texts[: rng.choice([2, 20, i])])
            if i > 10
            else generate_words(rng, 130)
        )
        excerpt = original[rng.randrange(len(original) // 3) :][
            : rng.randrange(45, 100)
        ]
        text = (
            generate_words(rng, 12)
            + apply_random_edits(rng, excerpt, rng.randrange(len(excerpt) * 3 // 10))
            + generate_words(rng, 12)
        )
        insert_pos = rng.randrange(len(text))
        texts.append(text[:insert_pos] + rng.choice([[], *lines]) + text[insert_pos:])

    expected_spans = []
    bigram_sets = [set(pairwise(text)) for text in texts]
    for doc_id, text in enumerate(texts):
        shared_counts = [
            sum(map(bigrams.__contains__, pairwise(text)))
            for bigrams in bigram_sets[:doc_id]
        ]
        sources = (
            source
            for source, count in zip(texts, shared_counts)
            if count >= rules.least_shared(2)
        )
        expected_spans.append(
            {
                range(*span)
                for source in sources
                for span in brute_force_alignments(text, source, rules)
            }
        )

    def flag_docs_with_missed_passages(passages):
        for doc_id, doc_spans in enumerate(expected_spans):
            covered = {
                pos
                for row in passages
                if row.doc_id == doc_id
                for pos in range(row.start_word, row.end_word)
            }
            assert covered <= set().union(*doc_spans), "only what aligns is cut"
            yield any(map(covered.isdisjoint, doc_spans))

    input_df = documents(spark, enumerate(texts))
    assert not any(
        flag_docs_with_missed_passages(
            find_passages(input_df, PassageRules(common_above=1000)).collect()
        )
    )
    passages = find_passages(input_df).collect()
    assert sum(flag_docs_with_missed_passages(passages)) <= 0.02 * sum(
        map(bool, expected_spans)
    )
    assert_rows_equal(find_passages(input_df, chunk_bytes=9000), passages)


def test_handles_high_frequency_passage_and_very_long_near_duplicate(spark):
    rng = random.Random(3)
    passage = generate_words(rng, 60)
    long_text = generate_words(rng, 150_000)
    texts = [
        long_text,
        apply_random_edits(rng, long_text, 1500),
        *(make_unique_words(f"a{n}-", 5) + passage for n in range(2000)),
    ]
    passages_df = find_passages(documents(spark, enumerate(texts)), chunk_bytes=50_000)
    lengths_df = passages_df.selectExpr("source_id", "end_word - start_word AS words")
    words_per_source = dict(lengths_df.groupBy("source_id").sum("words").collect())
    assert words_per_source[2] == 60 * 1999 and words_per_source[0] > 149_000


def test_passage_removal_preserves_other_bytes_and_columns(spark):
    passage = "  ".join(make_unique_words("é", 60))
    rows = [
        (1, passage),
        (2, f"Größe\n{passage}\tEnde 😀"),
        (2, "same id"),
        (3, f" {passage}\n"),
        (4, None),
        (None, ""),
    ]
    input_df = documents(spark, rows).selectExpr("*", "map('id', doc_id) AS tags")
    cleaned_df = remove_repeated_passages(input_df)
    assert cleaned_df.columns == input_df.columns
    assert_rows_equal(
        cleaned_df.drop("tags"),
        documents(
            spark, [(1, passage), (2, "Größe\n\tEnde 😀"), *rows[2:3], *rows[4:]]
        ),
    )
    emptied_row = (
        cut_passages(input_df, find_passages(input_df))
        .filter("document.doc_id = 3")
        .first()
    )
    assert words(emptied_row.text) == [] and emptied_row.passages[0].start_byte == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
