"""Sample documents to fill the token budget of each leaf in a mixture.

Each leaf's documents are reshuffled every epoch using the seed, and the budget selects a prefix of the
resulting stream. Only the last epoch can be partial, so the prefix is defined by a number of full epochs
and a cut-off in the last epoch's order. This plan is computed from ids and token counts alone; the texts
are then only filtered and replicated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitemerge.llm.common.ranking import with_exclusive_prefix_sum
from sitemerge.llm.common.tasks import save
from sitemerge.llm.common.words import split_words
from sitemerge.llm.mixing.budgets import Mixture, allocate_leaf_budgets
from sitemerge.operators.lookup import lookup_join
from sitemerge.runtime.scratch import release_materialized


@dataclass(frozen=True)
class Mix:
    uses: DataFrame
    """One row per sampled occurrence: ``document`` (the input row), its leaf's ``path`` and a zero-based ``epoch``."""
    leaves: DataFrame
    """One row per leaf: its ``path``, available tokens (``supply``) and allocated tokens (``budget``)."""

    @property
    def documents(self) -> DataFrame:
        """The input rows, repeated once for each time they were sampled."""
        return self.uses.select("document.*")


def mix_documents(
    documents: DataFrame,
    mixture: Mixture,
    total_tokens: int | None = None,
    tokens: Column | None = None,
) -> Mix:
    """Sample ``total_tokens`` tokens (default: the input's total) according to ``mixture``.

    ``documents`` must have ``doc_id``, ``text`` and the columns used by the mixture levels. ``tokens`` is
    the token count per document, defaulting to the word count plus one end token; null or negative counts
    are treated as 0. Documents are never truncated, even if longer than their leaf's budget: each leaf's
    sample ends at the document boundary nearest to its budget. If the whole tree cannot supply the total,
    every eligible document is sampled ``max_epochs`` times.

    Sampling depends on the seed and the data, not on row order or partitioning. Rows in a leaf with the
    same id and text all count towards the budget, and are selected or dropped together. Nulls are treated
    as ordinary values. Empty input produces an empty result.
    """
    token_count = (
        F.size(split_words(F.col("text"))) + 1
        if tokens is None
        else F.greatest(tokens, F.lit(0))
    )
    path = F.array(*(F.expr(level).cast("string") for level in mixture.levels)).alias(
        "path"
    )
    doc_key = F.xxhash64("doc_id", "text").alias("key")
    token_counts = documents.select(
        path, doc_key, token_count.cast("long").alias("tokens")
    )
    doc_sizes = save(
        token_counts.groupBy("path", "key").agg(F.sum("tokens").alias("tokens")),
        "document-sizes",
    )
    leaf_totals = save(
        doc_sizes.groupBy("path").agg(
            F.sum("tokens").alias("supply"), F.count("*").alias("rows")
        ),
        "supplies",
    )
    available_tokens, row_count = (
        value or 0 for value in leaf_totals.agg(F.sum("supply"), F.sum("rows")).first()
    )

    budgets = allocate_leaf_budgets(
        leaf_totals.drop("rows"),
        mixture,
        available_tokens if total_tokens is None else total_tokens,
    )
    leaves = save(budgets, "leaves")
    epochs = leaves.filter("budget > 0").selectExpr(
        "path", "budget DIV supply AS epochs", "budget % supply AS rest"
    )
    sort_key = F.xxhash64(F.lit(mixture.seed), "epochs", "key")
    last_epoch = lookup_join(
        doc_sizes, epochs.filter("rest > 0"), ["path"], "inner"
    ).withColumn("draw", sort_key)
    prefix = with_exclusive_prefix_sum(
        last_epoch, "path", F.col("tokens"), ["key"], row_count
    ).filter("2 * before + tokens <= 2 * rest")
    plan = save(
        lookup_join(
            epochs, prefix.groupBy("path").agg(F.max("draw").alias("cut_off")), ["path"]
        ),
        "mix-plan",
    )
    release_materialized(doc_sizes, leaf_totals)

    docs_with_plan = lookup_join(
        documents.select(path, doc_key, F.struct("*").alias("document")),
        plan,
        ["path"],
        "inner",
    )
    repeat_count = F.col("epochs") + F.when(sort_key <= F.col("cut_off"), 1).otherwise(
        0
    )
    epoch = F.explode(
        F.when(repeat_count > 0, F.sequence(F.lit(0), repeat_count.cast("int") - 1))
    )
    return Mix(docs_with_plan.select("document", "path", epoch.alias("epoch")), leaves)
