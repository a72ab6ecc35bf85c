"""Assign document pieces to training sequences.

Only a histogram of piece lengths is collected to the driver. The resulting patterns are converted to rank
ranges within each size bucket, and each piece is assigned to a sequence by its rank. Token ids are
shuffled once, when the placements are joined back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.llm.common.ranking import with_exclusive_prefix_sum
from sitemerge.llm.common.tasks import save
from sitemerge.llm.packing.cutting_stock import (
    MAX_PRICING_ITERATIONS,
    round_patterns,
    solve_relaxation,
)
from sitemerge.llm.packing.tokenizing import ID_BYTES, tokenize_and_split_documents
from sitemerge.operators.lookup import lookup_join
from sitemerge.runtime.scratch import release_materialized

# Lengths are rounded up into this many size buckets, which bounds the histogram, linear program and broadcast plan.
MAX_DISTINCT_SIZES = 256

_PLAN_COLUMNS = (
    "plan_size",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
)
_TOKEN_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 << 20),
}


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 2048,
    end_id: int = 1,
    max_padding: float = 0.02,
    seed: int = 0,
    *,
    max_sizes: int = MAX_DISTINCT_SIZES,
    max_pricings: int = MAX_PRICING_ITERATIONS,
) -> DataFrame:
    """Pack the texts of ``documents`` (``doc_id``, ``text``) into sequences of at most ``sequence_length`` tokens.

    Each document is tokenized and terminated with ``end_id``; null text is treated as empty. It is split
    every ``sequence_length`` tokens, and the pieces are packed intact using cutting-stock patterns. Patterns
    whose padding fraction would exceed ``max_padding`` are discarded: their pieces are concatenated and
    split again at sequence boundaries. Setting ``max_padding=1`` disables this fallback. Lengths are grouped
    into at most ``max_sizes`` buckets; setting it to ``sequence_length`` uses exact lengths but is slower.

    The result has one row per piece: ``doc_id``; ``start``, the token offset in the document; ``length``;
    ``doc_tokens``; ``sequence_id``, consecutive from 0; ``offset`` in the sequence, with no gaps; and ``ids``,
    as little-endian 32-bit integers. Every row is packed, even with a null or duplicate id, and other
    columns are ignored. ``tokenizer_file`` is the path to a ``tokenizers`` JSON file on the driver.
    The result does not depend on row order or partitioning. Empty input produces an empty result.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    bucket_width = -(-sequence_length // max_sizes)
    tokenized = tokenize_and_split_documents(
        documents, tokenizer_file, sequence_length, end_id
    ).withColumns(
        {
            "piece": F.monotonically_increasing_id(),
            "draw": F.xxhash64(F.lit(seed), "doc_id", "start", "ids"),
        }
    )
    pieces = save(tokenized, "pieces", _TOKEN_PARQUET_OPTIONS)
    size_bucket = F.least(
        F.ceil(F.col("length") / bucket_width), F.lit(sequence_length // bucket_width)
    )
    bucketed = pieces.select("piece", "length", "draw", size_bucket.alias("size"))
    histogram = bucketed.groupBy("size").agg(F.count("*"), F.sum("length")).collect()
    sizes, demand, token_counts = np.array(sorted(histogram), np.int64).reshape(-1, 3).T

    patterns, pattern_counts = solve_relaxation(
        sizes, demand, sequence_length // bucket_width, max_pricings=max_pricings
    )
    rounded_patterns = round_patterns(patterns, pattern_counts, demand)
    accepted_patterns = [
        entry
        for entry in rounded_patterns
        if entry[0] @ (token_counts / demand) >= (1 - max_padding) * sequence_length
    ]
    plan = F.broadcast(
        documents.sparkSession.createDataFrame(
            _build_rank_ranges(accepted_patterns, sizes)
        )
    )

    salted = save(_salt_duplicate_pieces(bucketed, int(demand.sum())), "untied")
    ranked = with_exclusive_prefix_sum(
        salted, "size", F.lit(1), ["piece"], int(demand.sum())
    )
    in_range = F.expr("size = plan_size AND before >= first_rank AND before < end_rank")
    sequence_id_expr = (
        "first_sequence + (before - first_rank) DIV per_sequence AS sequence_id"
    )
    assigned = save(
        ranked.join(plan, in_range, "left").selectExpr(
            "piece", "length", "draw", sequence_id_expr
        ),
        "assigned",
    )
    num_unassigned = int(
        demand.sum()
        - sum(pattern.sum() * count for pattern, count in accepted_patterns)
    )
    combined_placements = _assign_sequence_offsets(
        assigned.filter("sequence_id IS NOT NULL")
    ).unionByName(
        _concat_and_chunk(
            assigned.filter("sequence_id IS NULL"),
            num_unassigned,
            sum(entry[1] for entry in accepted_patterns),
            sequence_length,
        )
    )
    placements = save(combined_placements, "placements")
    release_materialized(salted, assigned)
    return lookup_join(
        placements, pieces.drop("length"), ["piece"], "inner"
    ).selectExpr(
        "doc_id",
        "start + skipped AS start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        f"substring(ids, int(skipped) * {ID_BYTES} + 1, int(length) * {ID_BYTES}) AS ids",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one row per sequence.

    The result has ``sequence_id``, ``n_tokens``, the ordered ``pieces`` and ``ids``. The ids are padded to
    ``sequence_length`` unless the token count is a power of two, which can be batched without padding.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    # Repartition first to avoid a map-side partial aggregation, which would sort the ids without reducing their volume.
    sequences = pieces.repartition("sequence_id").groupBy("sequence_id")
    pad_literal = f"X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}'"
    byte_length = (
        f"int(if(bit_count(n_tokens) = 1, n_tokens, {sequence_length})) * {ID_BYTES}"
    )
    return sequences.agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    ).selectExpr(
        "sequence_id",
        "n_tokens",
        "transform(parts, part -> struct(part.doc_id, part.start, part.length, part.offset)) AS pieces",
        f"rpad(aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)), {byte_length}, {pad_literal}) AS ids",
    )


def _salt_duplicate_pieces(pieces: DataFrame, num_pieces: int) -> DataFrame:
    """Salt ``draw`` with each duplicate's index to avoid skew when ranking. The order of duplicates does not matter."""
    rehashed = pieces.withColumnRenamed("draw", "original").withColumn(
        "draw", F.xxhash64("piece")
    )
    ranked = with_exclusive_prefix_sum(
        rehashed, "original", F.lit(1), ["piece"], num_pieces
    )
    return ranked.withColumn("draw", F.xxhash64("original", "before")).drop(
        "original", "before"
    )


def _build_rank_ranges(
    patterns_with_counts: list[tuple[np.ndarray, int]], sizes: np.ndarray
) -> pa.Table:
    """Return the rank range, first sequence id and pieces per sequence for each size in each pattern."""
    rows, next_rank, next_sequence = [], np.zeros_like(sizes), 0
    for pattern, count in patterns_with_counts:
        end_rank = next_rank + pattern * count
        rows += [
            (sizes[i], next_rank[i], end_rank[i], next_sequence, pattern[i])
            for i in np.flatnonzero(pattern)
        ]
        next_rank, next_sequence = end_rank, next_sequence + count
    return pa.table(
        dict(
            zip(
                _PLAN_COLUMNS,
                np.array(rows, np.int64).reshape(-1, len(_PLAN_COLUMNS)).T,
            )
        )
    )


def _assign_sequence_offsets(pieces: DataFrame) -> DataFrame:
    cumulative_length = (
        "sum(length) OVER (PARTITION BY sequence_id ORDER BY length DESC, draw, piece)"
    )
    return pieces.selectExpr(
        "piece",
        "0L AS skipped",
        "length",
        "sequence_id",
        f"{cumulative_length} - length AS offset",
    )


def _concat_and_chunk(
    pieces: DataFrame, num_pieces: int, first_sequence_id: int, sequence_length: int
) -> DataFrame:
    """Concatenate pieces and split every ``sequence_length`` tokens. Each piece spans at most two sequences."""
    concatenated = with_exclusive_prefix_sum(
        pieces.withColumn("row", F.lit(0)),
        "row",
        F.col("length"),
        ["piece"],
        num_pieces,
    )
    chunk_indices = F.expr(
        f"explode(sequence(before DIV {sequence_length}, (before + length - 1) DIV {sequence_length}))"
    )
    start = f"greatest(before, number * {sequence_length})"
    end = f"least(before + length, (number + 1) * {sequence_length})"
    return concatenated.withColumn("number", chunk_indices).selectExpr(
        "piece",
        f"{start} - before AS skipped",
        f"{end} - {start} AS length",
        f"{first_sequence_id} + number AS sequence_id",
        f"{start} % {sequence_length} AS offset",
    )
