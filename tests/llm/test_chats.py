"""Tests for quote-based message threading. All conversations are synthetic."""

import random
import textwrap
from collections import defaultdict

import pytest

from sitemerge.llm.chats import format_conversations, origins, thread_messages, threads
from sitemerge.llm.chats.quotations import parse_message
from tests.llm.support import EDGE_CASE_TEXTS, generate_words, table
from tests.support import assert_rows_equal

SCHEMA = "conv_id long, turn long, role string, text string"


def make_quoted_reply(quoted, text):
    return (
        "On Monday, Sam wrote:\n"
        + "".join(f"> {line}\n" for line in quoted.split("\n"))
        + f"\n{text}"
    )


@pytest.mark.parametrize(
    "text, own, depths",
    [
        ("  plain\n\n\n2 > 1 ", "  plain\n\n\n2 > 1 ", {0}),
        (
            make_quoted_reply(make_quoted_reply("First.", "Second."), "Third."),
            "Third.",
            {0, 1, 2},
        ),
        ("Yes.\n\n>>> deep\n> > less\n\n  No.\r\n>end", "Yes.\n\n  No.", {0, 1, 2, 3}),
        ("Try:\n```\n>>> 1 + 1\n```\n> ok?", "Try:\n```\n>>> 1 + 1\n```", {0, 1}),
        ("Sam wrote:\nno quotation follows", "Sam wrote:\nno quotation follows", {0}),
        ("Sam wrote:\n> \n\nTo an empty message.", "To an empty message.", {0}),
        ("> nothing of its own", "", {1}),
        (
            "Take 5 mg twice a day. That corrects what you said here:\n> Take 50.",
            "Take 5 mg twice a day.",
            {0, 1},
        ),
        ("I said no. Here is why:\n> Take 50.", "I said no. Here is why:", {0, 1}),
        (
            "On Jan. 5, 2024 at 9 a.m. Dr. Lee wrote:\n> Hi.\nYes. J. Doe said:\n> Bye.",
            "Yes.",
            {0, 1},
        ),
    ],
)
def test_separates_quotes_from_unquoted_text(text, own, depths):
    unquoted_text, passages = parse_message(text)
    assert unquoted_text == own and {passage.depth for passage in passages} == depths


def test_threading_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "user", "How do I bake bread? And how do I store it?"),
        (1, 1, "assistant", "> HOW do I\n>   bake bread?\n\nUse flour."),
        (1, 2, "assistant", "In a box."),
        (1, 3, "user", "> Use flour.\nWhich flour?"),
        (1, 4, "user", "> > And how do I store it?\n> In a box.\n\nThanks."),
        (1, 5, None, "> Something nobody said.\n> Said only later.\nHm."),
        (1, 6, "user", "Said only later."),
        (2, 0, "user", "Sam wrote:\n> Use flour.\nFrom another conversation."),
        (2, 1, "user", "> Use flour.\nNothing here says that this is a quotation."),
    ]
    threaded_df = thread_messages(table(spark, rows[::-1], SCHEMA))
    assert_rows_equal(
        threaded_df.select(
            "conv_id", "position", "turn", "reply_to", "linked_by_quote", "text"
        ),
        [
            (1, 0, 0, None, False, rows[0][3]),
            (1, 1, 1, 0, True, "Use flour."),
            (1, 2, 3, 1, True, "Which flour?"),
            (1, 3, 2, 0, True, "In a box."),
            (1, 4, 4, 2, True, "Thanks."),
            (1, 5, 5, 4, False, "Hm."),
            (1, 6, 6, 5, False, "Said only later."),
            (2, 0, 0, None, False, "From another conversation."),
            (2, 1, 1, 0, False, rows[-1][3]),
        ],
    )
    parts_df = format_conversations(threaded_df, "%s: %s|", part_messages=5).filter(
        "part = 1"
    )
    assert_rows_equal(
        parts_df.select("conv_id", "text"),
        [(1, "unknown: Hm.|user: Said only later.|")],
    )
    assert format_conversations(threaded_df, part_messages=None).count() == 2


def reference_thread_parents(messages):
    """Return the parent turn of each message, given as (body, *quoted_texts) with the outermost quote first."""
    parent_candidates = defaultdict(list)
    for turn, (_, *quoted) in enumerate(messages):
        quote_matches = [
            [i for i, (body, *_) in enumerate(messages) if body == text]
            for text in quoted
        ]
        resolved = [
            turn,
            *(matches[0] if len(matches) == 1 else None for matches in quote_matches),
            None,
        ]
        child = turn
        for depth, matches in enumerate(quote_matches, 1):
            upper_bound, lower_bound = (
                turn if resolved[depth - 1] is None else resolved[depth - 1]
            ), resolved[depth + 1]
            later_matches = [
                i for i in matches if lower_bound is not None and lower_bound < i < turn
            ]
            origin = (
                later_matches[0]
                if later_matches
                else max(i for i in matches if i < upper_bound)
            )
            if origin < child:
                parent_candidates[child].append((-depth, origin))
            child = origin
    return [
        None,
        *(
            max(parent_candidates[turn], default=(0, turn - 1))[1]
            for turn in range(1, len(messages))
        ),
    ]


def test_threading_matches_reference_with_duplicate_texts_and_literal_quote_markers(
    spark, monkeypatch
):
    monkeypatch.setattr(origins, "_NUMBERS_PER_RANGE", 16)
    rng = random.Random(2)
    messages = [
        ("Tea?",),
        ("Yes.",),
        ("Milk?",),
        ("Yes.",),
        ("Good.", "Yes.", "Milk?"),
        ("Here.", "Yes.", "Tea?"),
    ]
    for turn in range(len(messages), 300):
        body = rng.choice(["Yes.", "No.", f"Point {turn}."])
        messages.append((body, *rng.choice(messages)[: rng.randrange(4)]))
    parents = reference_thread_parents(messages)
    assert parents[4:6] == [3, 1]

    rows, expected = [], []
    for turn, (body, *quoted) in enumerate(messages):
        body += rng.choice(["", "\n>= 18 adult\n>>> 1 + 1"])
        lines = [f"{'>' * depth} {text}" for depth, text in enumerate(quoted, 1)]
        rows.append((1, turn, "user", "\n".join([*lines[::-1], body])))
        expected.append((turn, parents[turn], body))
    assert_rows_equal(
        thread_messages(table(spark, rows, SCHEMA)).select("turn", "reply_to", "text"),
        expected,
    )


def test_reconstructs_large_reply_tree_from_rewrapped_quotes(spark, monkeypatch):
    monkeypatch.setattr(threads, "_NUMBERS_PER_RANGE", 64)
    rng, replies = random.Random(1), defaultdict(list)
    texts = [
        f"Message {turn} says {' '.join(generate_words(rng, 20))}."
        for turn in range(1500)
    ]
    parents = [
        None,
        *(rng.choice([0, turn - 1, rng.randrange(turn)]) for turn in range(1, 1500)),
    ]
    rows = [(1, 0, "user", texts[0])]
    for turn, parent in list(enumerate(parents))[1:]:
        replies[parent].append(turn)
        rows.append(
            (
                1,
                turn,
                "user",
                make_quoted_reply(textwrap.fill(texts[parent], 30), texts[turn]),
            )
        )

    def walk_preorder(turn):
        return [
            turn,
            *(
                descendant
                for reply in replies[turn]
                for descendant in walk_preorder(reply)
            ),
        ]

    actual_df = thread_messages(table(spark, rows, SCHEMA)).select(
        "position", "turn", "reply_to", "text"
    )
    assert_rows_equal(
        actual_df,
        [
            (pos, turn, parents[turn], texts[turn])
            for pos, turn in enumerate(walk_preorder(0))
        ],
    )


def test_handles_nulls_ties_duplicates_and_long_messages(spark):
    long_text = "A sentence. " * 100_000
    rows = [(None, turn, None, text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (1, None, "user", "last"),
        *((1, 0, "user", text) for text in "baa"),
        (2, 0, "", long_text),
    ]
    expected = [(None, pos, text or "") for pos, text in enumerate(EDGE_CASE_TEXTS)]
    expected += [(1, 0, "a"), (1, 1, "b"), (1, 2, "last"), (2, 0, long_text)]
    assert_rows_equal(
        thread_messages(table(spark, rows, SCHEMA)).select(
            "conv_id", "position", "text"
        ),
        expected,
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_conversations(thread_messages(table(spark, [], SCHEMA))).collect() == []
    )
