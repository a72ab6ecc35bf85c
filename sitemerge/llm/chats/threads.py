"""Link each message to its parent and traverse each conversation's reply tree.

All steps are joins or aggregations over messages, so a conversation of any size is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.llm.chats.origins import own_blocks, infer_parents_from_quotes
from sitemerge.llm.chats.quotations import parse_message
from sitemerge.llm.common.chunks import slice_batches_by_text_size
from sitemerge.llm.common.tasks import Columns, map_batches, save
from sitemerge.operators.frames import drop_duplicates_by_key
from sitemerge.operators.graphs import find_roots
from sitemerge.operators.lookup import lookup_join
from sitemerge.operators.numbering import allocate_ids
from sitemerge.runtime.scratch import release_materialized

CHAT_TEMPLATE = "<|%s|>\n%s<|end|>\n"

_PARSED_SCHEMA = (
    "conv_id long, turn long, role string, digest long, text string, "
    "passages array<struct<depth: int, key: long, length: int, doubtful_block: long>>"
)
_THREADED_SCHEMA = "conv_id long, turn long, role string, text string, reply_to long, linked_by_quote boolean, position long"
_PARSE_BATCH_BYTES = 1 << 20
_NUMBERS_PER_RANGE = 1 << 16


def thread_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate and thread messages (``conv_id``, ``turn``, ``role``, ``text``), removing quoted text.

    A message's parent is the earlier message that contributes the most text to its outermost matched quote,
    counting only passages with a unique source. If every quoted passage has several sources, the parent is
    the first one after the nested quote's source, or else the latest one. For a message without quotes, the
    parent is inferred from nested quotes in later messages, falling back to the previous message.
    Blocks with quote markers but no attribution and no match in another message are kept as original text.

    Adds ``reply_to``, the parent's turn (null for the root message); ``linked_by_quote``; and ``position``,
    the zero-based index in a depth-first preorder traversal that visits earlier replies first.

    Duplicate rows are dropped. Null turns sort last, with ties broken by role and text. Messages with a null
    ``conv_id`` form one conversation. Null text is treated as empty, other columns are ignored, and empty
    input returns no rows.
    """
    parsed = save(_parse_messages(messages), "parsed-messages")
    deduplicated = drop_duplicates_by_key(
        parsed, ["conv_id", "turn", "role", "digest"]
    ).withColumn("undated", F.isnull("turn"))
    empty_ids = messages.sparkSession.range(0)
    numbered = allocate_ids(
        deduplicated,
        ["conv_id", "undated", "turn", "role", "text", "digest"],
        empty_ids,
        "message",
    )
    release_materialized(parsed)
    numbered = numbered.withColumn("conversation", F.array("conv_id"))

    roots = numbered.groupBy("conversation").agg(F.min("message").alias("opening"))
    with_roots = lookup_join(
        numbered.select("conversation", "message"), roots, ["conversation"], "inner"
    )
    parent_expr = "coalesce(quoted, if(message > opening, message - 1, NULL)) AS parent"
    linked = lookup_join(with_roots, infer_parents_from_quotes(numbered), ["message"])
    tree = save(
        linked.selectExpr(
            "message", "opening", parent_expr, "quoted IS NOT NULL AS linked_by_quote"
        ),
        "replies",
    )

    entry_times = (
        find_roots(_build_euler_tour(tree))
        .filter("node % 2 = 0")
        .selectExpr("node DIV 2 AS message", "-steps AS moment")
    )
    preorder = allocate_ids(
        lookup_join(tree, entry_times, ["message"], "inner"),
        ["opening", "moment"],
        empty_ids,
        "place",
    )
    turns = numbered.selectExpr("message", "turn AS reply_to")
    thread_metadata = lookup_join(
        lookup_join(preorder, turns, {"parent": "message"}),
        own_blocks(numbered),
        ["message"],
    )
    threaded = lookup_join(numbered, thread_metadata, ["message"], "inner").selectExpr(
        "conv_id",
        "turn",
        "role",
        "text",
        "reply_to",
        "linked_by_quote",
        "place - opening AS position",
        "own_blocks",
    )
    return map_batches(threaded, _resolve_ambiguous_blocks, _THREADED_SCHEMA)


def format_conversations(
    threaded: DataFrame, template: str = CHAT_TEMPLATE, part_messages: int | None = 256
) -> DataFrame:
    """Render the output of ``thread_messages`` as training rows: ``conv_id``, ``part``, ``messages`` and ``text``.

    ``template`` is formatted with each message's role ("unknown" if null) and text. Conversations with more
    than ``part_messages`` messages are split into several rows, indexed by ``part`` from 0, so each row fits
    in task memory. Pass None to return one row per conversation regardless of length.
    """
    message = F.struct(
        "position", "turn", "role", "text", "reply_to", "linked_by_quote"
    )
    part = F.expr(f"position DIV {part_messages:d}" if part_messages else "0L")
    parts = threaded.withColumn("part", part).groupBy("conv_id", "part")
    rendered = F.transform(
        "messages",
        lambda msg: F.format_string(
            template, F.coalesce(msg["role"], F.lit("unknown")), msg["text"]
        ),
    )
    conversations = parts.agg(F.sort_array(F.collect_list(message)).alias("messages"))
    return conversations.withColumn("text", F.array_join(rendered, ""))


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Extract passages and strip quotes. Text with ambiguous blocks is left intact until a later join resolves them."""

    def parse(text: str) -> tuple[str, list]:
        unquoted_text, passages = parse_message(text)
        return (
            text
            if any(passage.doubtful_block for passage in passages)
            else unquoted_text
        ), passages

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches_by_text_size(batches, _PARSE_BATCH_BYTES):
            yield *batch.columns[:-1], *zip(*map(parse, batch["text"].to_pylist()))

    text = F.coalesce("text", F.lit(""))
    id_columns = (F.col(name).cast("long") for name in ("conv_id", "turn"))
    input_df = messages.select(
        *id_columns, "role", F.xxhash64(text).alias("digest"), text.alias("text")
    )
    return map_batches(input_df, parse_partition, _PARSED_SCHEMA)


def _resolve_ambiguous_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        texts = batch["text"]
        if batch["own_blocks"].null_count < len(batch):
            texts_with_blocks = zip(texts.to_pylist(), batch["own_blocks"].to_pylist())
            texts = [
                (
                    text
                    if block_hashes is None
                    else parse_message(text, set(block_hashes))[0]
                )
                for text, block_hashes in texts_with_blocks
            ]
        yield (
            texts if name == "text" else batch[name] for name in batch.column_names[:-1]
        )


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Build each tree's Euler tour as a linked list: node ``2 * m`` enters message ``m`` and ``2 * m + 1`` exits it."""
    replies = tree.filter("parent IS NOT NULL").withColumn(
        "range", F.expr(f"message DIV {_NUMBERS_PER_RANGE}")
    )
    # A message can have a very large number of replies, so order them within ID buckets first to limit skew.
    buckets = replies.groupBy("parent", "range").agg(F.min("message").alias("first"))
    next_buckets = buckets.selectExpr(
        "parent",
        "range",
        "lead(first) OVER (PARTITION BY parent ORDER BY range) AS beyond",
    )
    with_siblings = replies.selectExpr(
        "*",
        "lead(message) OVER (PARTITION BY parent, range ORDER BY message) AS sibling",
    )
    exit_edges = lookup_join(
        with_siblings, next_buckets, ["parent", "range"], "inner"
    ).selectExpr(
        "2 * message + 1 AS node",
        "coalesce(2 * sibling, 2 * beyond, 2 * parent + 1) AS parent",
    )
    first_replies = buckets.groupBy("parent").agg(F.min("first").alias("first"))
    entry_edges = lookup_join(
        tree.select("message"), first_replies, {"message": "parent"}
    ).selectExpr(
        "2 * message AS node", "coalesce(2 * first, 2 * message + 1) AS parent"
    )
    return entry_edges.union(exit_edges)
