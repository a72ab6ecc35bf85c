"""Find exact duplicates by sorting the full texts, so hash collisions cannot cause false matches.

Texts are range-partitioned in a single shuffle (see ``splitters``). Spark's external sort makes
duplicates adjacent within a range, and comparing each full text with the previous one splits the
range into *runs* of equal texts. A heavily duplicated text can span many ranges, with one run in
each. These runs are merged afterwards using one copy of the text per run.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitemerge.llm.common.tasks import save
from sitemerge.llm.copies.splitters import RANGE_BYTES, RangeBoundaries
from sitemerge.operators.lookup import lookup_join

Normaliser = Callable[[Column], Column]
KeepPolicy = Literal["smallest", "largest"]

# Sort key within a run. Bitwise NOT reverses integer order without overflow.
_KEEP_ORDER_EXPRESSIONS = {"smallest": "doc_id", "largest": "~doc_id"}


def as_written(text: Column) -> Column:
    """Return the text unchanged, so only byte-identical texts match."""
    return text


def without_case_and_spacing(text: Column) -> Column:
    """Lowercase the text and collapse and trim ASCII whitespace, so matching ignores case and spacing."""
    return F.trim(F.regexp_replace(F.lower(text), r"[\x20\x09-\x0D]+", " "))


def find_copies(
    documents: DataFrame,
    normalise: Normaliser = as_written,
    keep: KeepPolicy = "smallest",
    *,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) by normalized text and flag the one to keep in each group.

    Returns one row per document with ``doc_id``; ``keep_id``, the smallest or largest ID in the group;
    ``group_size``; ``kept``, true for exactly one row per group; and ``text_sha256``, the digest of
    the normalized UTF-8 text.

    Null texts are treated as empty, and texts are compared in full regardless of length. A null ID is
    kept only if its group has no non-null ID. Duplicate rows are all counted, and at most one of them
    is kept. Other columns are ignored. Empty input produces empty output.
    """
    return _mark_duplicates(documents, normalise, keep, range_bytes)


def drop_copies(
    documents: DataFrame,
    normalise: Normaliser = as_written,
    keep: KeepPolicy = "smallest",
    *,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return the documents kept by ``find_copies``, with all their columns and their original text.

    Ties between rows with the same ID and normalized text are broken arbitrarily.
    """
    flagged = _mark_duplicates(
        documents, normalise, keep, range_bytes, F.struct("*").alias("document")
    )
    return flagged.filter("kept").select("document.*")


def _mark_duplicates(
    documents: DataFrame,
    normalise: Normaliser,
    keep: KeepPolicy,
    range_bytes: int,
    *extra_cols: Column,
) -> DataFrame:
    if keep not in _KEEP_ORDER_EXPRESSIONS:
        raise ValueError(
            f"keep must be one of {list(_KEEP_ORDER_EXPRESSIONS)}, not {keep!r}"
        )
    content = F.coalesce(normalise(F.coalesce("text", F.lit(""))), F.lit("")).cast(
        "binary"
    )
    df = documents.select(
        F.col("doc_id").cast("long"), content.alias("content"), *extra_cols
    )
    runs = save(_assign_runs(df, RangeBoundaries.sample(df, range_bytes), keep), "runs")
    return lookup_join(runs, _merge_boundary_runs(runs), ["range", "run"]).selectExpr(
        "doc_id",
        "coalesce(overall_leader, leader).doc_id AS keep_id",
        "coalesce(overall_size, size) AS group_size",
        "opens_run AND coalesce(overall_leader, leader).range = range AS kept",
        "text_sha256",
        *df.columns[2:],
    )


def _assign_runs(
    rows: DataFrame, boundaries: RangeBoundaries, keep: KeepPolicy
) -> DataFrame:
    """Add each row's ``run``, with the run's ``leader`` (its first row's sort key) and ``size``.

    ``content`` is retained only on the first row of runs at a range boundary.
    """
    sort_key_expr = f"struct(doc_id IS NULL AS nameless, {_KEEP_ORDER_EXPRESSIONS[keep]} AS precedence, doc_id, range)"
    range_window = Window.partitionBy("range").orderBy("content", "standing")
    run_window = Window.partitionBy("range", "run")
    return (
        boundaries.place(rows)
        .repartitionById(boundaries.ranges, "range")
        .withColumn("standing", F.expr(sort_key_expr))
        .withColumn(
            "opens_run",
            ~F.col("content").eqNullSafe(F.lag("content").over(range_window)),
        )
        .withColumn(
            "run",
            F.count_if("opens_run").over(
                range_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("content", F.expr("if(opens_run AND at_edge, content, NULL)"))
        .withColumns(
            {
                "leader": F.min("standing").over(run_window),
                "size": F.count("*").over(run_window),
            }
        )
        .drop("standing", "at_edge")
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """For each run at a range boundary, compute the leader and total size across all runs with the same content."""
    runs_by_content = runs.filter("content IS NOT NULL").groupBy("content")
    return runs_by_content.agg(
        F.min("leader").alias("overall_leader"),
        F.sum("size").alias("overall_size"),
        F.collect_list(F.struct("range", "run")).alias("runs"),
    ).select(F.inline("runs"), "overall_leader", "overall_size")
