"""Count links per document, verifying each similar pair once and never shuffling the pairs.

Each pair of tiles in a block forms a cell, in which nodes of the higher tile probe the tree of the lower.
Two nodes may share several blocks, so their link is counted only in the block with the smallest ID.
"""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.llm.common.tasks import save
from sitemerge.llm.jaccard.cells import map_cells
from sitemerge.llm.jaccard.count_tree import CountTree, reaches
from sitemerge.operators.lookup import lookup_join


class _CellAssignment(NamedTuple):
    """A node assigned to the cell for a block's tile pair (``low``, ``high``). Its own ``tile`` is one of the two."""

    block: int
    low: int
    high: int
    tile: int
    node: int
    copies: int
    lower_blocks: list[int]
    shingles: bytes


def with_link_counts(
    doc_nodes: DataFrame, blocks: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add ``n_links`` to ``doc_nodes``, which has one row per document with its ``node`` (null if it cannot have links).

    ``blocks`` has one row per (``block``, ``node``), with its ``shingles``, its ``tile`` and the number of ``tiles``.
    """
    doc_counts = (
        doc_nodes.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.count("*").alias("copies"))
    )
    # The collected list is bounded: a node has at most one block per prefix shingle.
    node_blocks = blocks.groupBy("node").agg(F.collect_list("block").alias("homes"))
    enriched = lookup_join(
        blocks,
        lookup_join(node_blocks, doc_counts, ["node"], "inner"),
        ["node"],
        "inner",
    )
    assignments = enriched.withColumn(
        "other", F.expr("explode(sequence(0L, tiles - 1))")
    ).withColumns(
        {
            "low": F.least("tile", "other"),
            "high": F.greatest("tile", "other"),
            "lower_blocks": F.expr("filter(homes, home -> home < block)"),
        }
    )
    count_links = partial(_count_cell_links, threshold=threshold)
    cell_counts = map_cells(
        assignments,
        _CellAssignment,
        ["block", "low", "high"],
        "tile",
        count_links,
        "node long, links long",
    )
    partial_counts = cell_counts.union(doc_counts.selectExpr("node", "copies - 1"))
    link_counts = save(
        partial_counts.groupBy("node").agg(F.sum("links").alias("n_links")),
        "link-counts",
    )
    return lookup_join(doc_nodes, link_counts, ["node"]).fillna({"n_links": 0})


def _count_cell_links(
    seats: list[_CellAssignment], threshold: Fraction
) -> Iterable[tuple[int, int]]:
    """Return (node, number of linked documents) for each node with links counted in this cell."""
    *_, tiles, nodes, doc_counts, lower_blocks, sets = zip(*seats)
    indexed, probes = (
        np.flatnonzero(np.equal(tiles, tile)) for tile in (seats[0].low, seats[0].high)
    )
    if not (len(indexed) and len(probes)):
        return []
    tree = CountTree([np.frombuffer(shingles, np.uint64) for shingles in sets], indexed)
    positions = np.arange(len(seats))
    doc_counts = np.array(doc_counts)
    link_counts = np.zeros(len(seats), np.int64)
    lower_block_ids = np.array(
        [block for node_blocks in lower_blocks for block in node_blocks], np.int64
    )
    member_positions = np.repeat(positions, list(map(len, lower_blocks)))
    for probe in probes:
        eligible = positions < probe
        eligible[
            member_positions[
                np.isin(lower_block_ids, np.array(lower_blocks[probe], np.int64))
            ]
        ] = False
        candidates = (
            tree.candidates(probe, eligible, threshold)
            if eligible[indexed].any()
            else ()
        )
        if len(candidates):
            is_similar = reaches(
                tree.overlaps(probe, candidates),
                tree.sizes[candidates] + tree.sizes[probe],
                threshold,
            )
            link_counts[probe] += doc_counts[candidates[is_similar]].sum()
            link_counts[candidates[is_similar]] += doc_counts[probe]
    return [(node, count) for node, count in zip(nodes, link_counts.tolist()) if count]
