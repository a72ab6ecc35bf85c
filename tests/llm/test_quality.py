"""Tests for text statistics against a pure Python reference, and for learned rules on held-out examples."""

import random
import re
from collections import Counter

import numpy as np

from sitemerge.llm.quality import (
    DecisionList,
    judge_documents,
    keep_good_documents,
    learn_quality_rules,
)
from sitemerge.llm.quality.decision_list import Rule, Threshold, learn_decision_list
from sitemerge.llm.quality.statistics import COUNT_FEATURES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_words,
    table,
    words,
)
from tests.support import assert_rows_equal


def reference_statistics(text):
    tokens = words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeat_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 10 or 100 * repeat_count > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeat_count,
        failed,
        not failed,
    )


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "A ", "b\n", "\n", " \n", "#| ", "😀\r\n", "a\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    at_repeat_limit = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    texts += [
        *EDGE_CASE_TEXTS,
        at_repeat_limit,
        at_repeat_limit.replace(" 7 ", " "),
        " ".join(generate_words(rng, 200_000, 30)),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    verdicts_df = judge_documents(documents(spark, rows), DecisionList())
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
    assert_rows_equal(
        verdicts_df.select("document.doc_id", *COUNT_FEATURES, "base_failed", "kept"),
        expected,
    )


def test_sequential_covering_learns_target_concept_from_noisy_labels(spark):
    rng = np.random.default_rng(2)
    x, y, z = features = rng.random((3, 8000))
    true_labels = ~((x > 0.9) | ((y < 0.3) & (z > 0.6)))
    noisy_labels = true_labels ^ (rng.random(8000) < 0.03)
    model = learn_decision_list(
        dict(zip("xyz", features[:, :6000])), noisy_labels[:6000]
    )
    held_out_df = spark.createDataFrame(
        features.T[6000:].tolist(), "x double, y double, z double"
    )
    predictions = [row[0] for row in held_out_df.select(model.verdict()).collect()]
    assert np.mean(predictions == true_labels[6000:]) > 0.99 and len(model.rules) <= 5


def test_first_matching_rule_takes_precedence(spark):
    rules = DecisionList(
        (
            Rule((Threshold("id", True, 2.5),), True),
            Rule((Threshold("id", True, 0.5),), False),
        )
    )
    actual = spark.range(4).select(rules.verdict(), rules.reason()).collect()
    assert actual == [
        (True, None),
        (False, "id > 0.5"),
        (False, "id > 0.5"),
        (True, "id > 2.5"),
    ]


def test_learned_rules_drop_unlabelled_low_quality_and_keep_clean_documents(spark):
    rng = random.Random(3)
    # Generate two kinds of low-quality text, both of which pass the base rules.
    corruptions = {0: lambda word: f"{word}###", 1: str.upper}
    rows = [
        (
            n,
            list(
                map(
                    corruptions.get(n % 7, str),
                    generate_words(rng, rng.randrange(30, 200)),
                )
            ),
        )
        for n in range(600)
    ]
    labels = [(n, int(n % 7 > 1)) for n in range(400)] + [
        (0, 1),
        (2, None),
        (None, 0),
        (9999, 0),
    ]
    input_df = documents(spark, rows)
    rules = learn_quality_rules(
        input_df, table(spark, labels, "doc_id long, quality int"), max_examples=300
    )
    filtered_df = keep_good_documents(input_df, rules)
    assert_rows_equal(filtered_df, input_df.where("doc_id % 7 > 1"))


def test_filter_plan_has_no_python_udf_or_shuffle_and_tokenizes_once(spark):
    input_df = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_executed_plan(
        keep_good_documents(
            input_df,
            DecisionList((Rule((Threshold("chars_per_word", True, 9),), False),)),
        )
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert len(re.findall(r"regexp_extract_all\([^\[]*\[\^", plan)) == 1


def test_handles_empty_documents_and_labels(spark):
    empty_df = documents(spark, [])
    rules = learn_quality_rules(empty_df, table(spark, [], "doc_id long, quality int"))
    assert rules == DecisionList() and keep_good_documents(empty_df, rules).isEmpty()
