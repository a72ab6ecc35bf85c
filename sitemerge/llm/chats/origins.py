"""Join quoted passages to their source messages, which contain them as unquoted text.

Message IDs increase within a conversation. To avoid join fan-out, a passage is never joined to all of its
candidate sources: a "Yes." that appears in thousands of messages is resolved with an as-of join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.llm.common.tasks import save
from sitemerge.operators.frames import union_all
from sitemerge.operators.lookup import semi_join, lookup_join

_NUMBERS_PER_RANGE = 1 << 16


def infer_parents_from_quotes(messages: DataFrame) -> DataFrame:
    """Return the parent ID (``quoted``) of each ``message`` whose parent can be inferred from quotes."""
    matched_quotes = _with_source_messages(messages, "depth > 0").filter(
        "origin < message"
    )
    scores = matched_quotes.groupBy("message", "depth", "origin").agg(
        F.expr("sum(if(origin = last_holder, length, 0)) AS sure_length"),
        F.sum("length").alias("length"),
        F.expr("max(struct(length, passage)).passage AS passage"),
    )
    best_matches = scores.groupBy("message", "depth").agg(
        F.expr("max(struct(sure_length, length, origin, passage)) AS best")
    )
    unique_source_expr = "if(best.sure_length > 0, best.origin, NULL)"
    depth_window = "OVER (PARTITION BY message ORDER BY depth)"
    neighbour_exprs = (
        f"lead({unique_source_expr}) {depth_window} AS answered",
        f"coalesce(lag({unique_source_expr}) {depth_window}, message) AS replier",
    )
    levels = save(
        best_matches.selectExpr("message", "depth", "best.*", *neighbour_exprs),
        "quoted-levels",
    )
    levels = lookup_join(
        levels,
        _select_source_message(levels.filter("sure_length = 0"), messages),
        ["message", "depth"],
    )
    levels = levels.withColumn("origin", F.coalesce("holder", "origin"))

    # The source at each quote depth replies to the source at the next depth. Prefer the shallowest
    # evidence, so a message's own quotes take precedence over nested quotes in later messages.
    candidate_edges = levels.selectExpr(
        f"coalesce(lag(origin) {depth_window}, message) AS replier", "depth", "origin"
    )
    candidate_edges = candidate_edges.filter("origin < replier").groupBy(
        F.col("replier").alias("message")
    )
    return candidate_edges.agg(F.expr("max(struct(-depth, origin)).origin AS quoted"))


def own_blocks(messages: DataFrame) -> DataFrame:
    """For each ``message`` with ambiguous blocks, collect as ``own_blocks`` those that match no other message."""
    blocks = _with_source_messages(messages, "doubtful_block != 0").groupBy(
        "message", "doubtful_block"
    )
    classified = blocks.agg(
        F.expr("bool_or(origin != message OR last_holder != message) AS traced")
    )
    return classified.groupBy("message").agg(
        F.expr("collect_list(if(traced, NULL, doubtful_block)) AS own_blocks")
    )


def _explode_passages(messages: DataFrame, condition: str) -> DataFrame:
    passages = messages.select("conversation", "message", F.inline("passages")).filter(
        condition
    )
    return passages.withColumn("passage", F.xxhash64("conversation", "key"))


def _with_source_messages(messages: DataFrame, condition: str) -> DataFrame:
    unquoted_by_passage = _explode_passages(messages, "depth = 0").groupBy("passage")
    sources = unquoted_by_passage.agg(
        F.min("message").alias("origin"), F.max("message").alias("last_holder")
    )
    return lookup_join(
        _explode_passages(messages, condition).drop("conversation", "key"),
        sources,
        ["passage"],
    )


def _select_source_message(levels: DataFrame, messages: DataFrame) -> DataFrame:
    """Select the source message (``holder``) for each quote level.

    Prefer the first candidate after ``answered``, falling back to the last candidate before ``replier``.
    Negating the IDs turns the forward search into a backward one, so a single as-of join handles both.
    """
    candidates = semi_join(
        _explode_passages(messages, "depth = 0").select("passage", "message"),
        levels,
        ["passage"],
    )
    candidates = candidates.selectExpr(
        "passage", "stack(2, true, -message, false, message) AS (forwards, at)"
    )
    lookups = levels.selectExpr(
        "passage",
        "message",
        "depth",
        "stack(2, true, -answered, false, replier) (forwards, at)",
    )
    matches = _asof_join_backward(lookups.dropna(), candidates).filter(
        "abs(found) < message"
    )
    return matches.groupBy("message", "depth").agg(
        F.expr("max_by(abs(found), forwards) AS holder")
    )


def _asof_join_backward(lookups: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``found``, the largest candidate ``at`` strictly less than each lookup's ``at``.

    Rows are bucketed by ID range to limit the size of window partitions.
    """
    bucket_keys = ["passage", "forwards", "range"]
    preceding_frame = "BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    timeline = union_all([candidates.withColumn("held", F.col("at")), lookups])
    timeline = save(
        timeline.withColumn("range", F.expr(f"at DIV {_NUMBERS_PER_RANGE}")), "holders"
    )
    bucket_maxima = timeline.groupBy(*bucket_keys).agg(F.max("held").alias("held"))
    cross_bucket_expr = f"max(held) OVER (PARTITION BY passage, forwards ORDER BY range ROWS {preceding_frame}) AS far"
    in_bucket_expr = f"max(held) OVER (PARTITION BY passage, forwards, range ORDER BY at RANGE {preceding_frame}) AS near"
    in_bucket_matches = timeline.selectExpr("*", in_bucket_expr).filter("held IS NULL")
    return lookup_join(
        in_bucket_matches,
        bucket_maxima.selectExpr(*bucket_keys, cross_bucket_expr),
        bucket_keys,
        "inner",
    ).withColumn("found", F.coalesce("near", "far"))
