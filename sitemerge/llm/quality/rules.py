"""Train quality rules on labelled documents and apply them to filter out low-quality text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.llm.quality.decision_list import DecisionList, learn_decision_list
from sitemerge.llm.quality.statistics import FEATURES, compute_text_statistics
from sitemerge.operators.lookup import semi_join


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> DecisionList:
    """Fit a decision list to the documents (``doc_id``, ``text``) whose ``quality`` in ``labels`` is 0 or 1.

    Samples up to ``max_examples`` documents by a seeded hash of the id. Only their ids are broadcast and
    only their statistics are collected. Null and conflicting labels are ignored, and duplicate rows count
    once. With no training examples, the decision list is empty and accepts every document.
    """
    sample_hash = F.xxhash64("doc_id", F.lit(seed))
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    labels_by_doc = labels.filter("quality IN (0, 1)").groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    consistent_labels = labels_by_doc.agg(F.avg("quality").alias("quality")).filter(
        "quality IN (0, 1)"
    )
    sample = (
        semi_join(consistent_labels, texts, ["doc_id"])
        .orderBy(sample_hash, "doc_id")
        .limit(max_examples)
    )
    text_stats = compute_text_statistics(texts.join(F.broadcast(sample), "doc_id"))
    examples = text_stats.select(
        "document.doc_id", "document.quality", *FEATURES
    ).distinct()
    rows = (
        examples.orderBy(sample_hash, *FEATURES)
        .limit(max_examples)
        .select("quality", *FEATURES)
        .collect()
    )
    training_data = np.array(rows, float).reshape(len(rows), len(FEATURES) + 1)
    return learn_decision_list(
        dict(zip(FEATURES, training_data.T[1:])), training_data[:, 0] == 1, seed=seed
    )


def judge_documents(
    documents: DataFrame,
    rules: DecisionList,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Return the output of ``compute_text_statistics`` plus three quality columns, one row per input row.

    ``base_failed`` is true if a text has fewer than ``min_words`` words (including null texts) or more than
    ``max_repeat_percent`` percent of its words in repeated n-grams. ``kept`` is false for those rows and the
    verdict of ``rules`` otherwise. ``rule`` is the matching learned rule, if any. The input columns are
    nested under ``document`` to avoid name collisions.
    """
    base_failed = F.expr(
        f"n_words < {min_words:d} OR 100 * n_repeat_words > {max_repeat_percent:d} * n_words"
    )
    return compute_text_statistics(documents).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & rules.verdict(),
            "rule": rules.reason(),
        }
    )


def keep_good_documents(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the input rows that pass ``judge_documents``, unchanged."""
    return judge_documents(documents, rules).filter("kept").select("document.*")
