"""Cluster documents by exact Jaccard similarity of their shingle sets, without enumerating all pairs.

1. Identical sets are deduplicated into a single *node*.
2. Nodes that share a prefix shingle are assigned to a *block*, keyed by the smallest node ID with
   that shingle. Every similar pair shares a block, and each node is in few blocks because near
   duplicates tend to have the same block keys.
3. Each block is split into *tiles* of bounded size, and each tile is self-joined using an R-tree. A
   few bridge nodes are replicated to a second tile, which connects very large clusters in linear time.
4. Only a block's *outliers* (``stray``), the nodes outside its largest component, can still be missing
   a link. They probe the trees of all tiles in the block, so no connection is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitemerge.llm.common.chunks import CHUNK_BYTES, store_corpus
from sitemerge.llm.common.tasks import LARGE_ROW_PARQUET_OPTIONS, save
from sitemerge.llm.jaccard.cells import map_cells
from sitemerge.llm.jaccard.count_tree import CountTree, reaches
from sitemerge.llm.jaccard.link_counts import with_link_counts
from sitemerge.llm.jaccard.shingles import profile_documents
from sitemerge.operators.frames import drop_duplicates_by_key
from sitemerge.operators.graphs import label_connected_components
from sitemerge.operators.lookup import lookup_join
from sitemerge.runtime.scratch import release_materialized

SETS_PER_TILE = 512

_SHINGLES_PER_SLOT = 2048
_BRIDGE_SAMPLING_INTERVAL = 16
_HOME_TILE_EXPR = "pmod(xxhash64(node), tiles)"
_LINK_SCHEMA = "a long, b long, doc_a long, doc_b long, similarity double"


class _CellAssignment(NamedTuple):
    """A node assigned to a *cell* (block, tile, batch), in which probe nodes query one tree of indexed nodes."""

    block: int
    tile: int
    batch: int
    node: int
    first_id: int | None
    label: int
    """Component label. Nodes with the same label are known to be connected."""
    stray: bool
    indexed: bool
    probe: bool
    shingles: bytes


@dataclass(frozen=True)
class JaccardJoin:
    documents: DataFrame
    """One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` and, if requested, ``n_links``."""
    links: DataFrame
    """Verified links between distinct sets (``doc_a``, ``doc_b``, ``similarity``), each set identified by its
    smallest doc_id. The links span every component; pairs already known to be connected are skipped."""
    duplicates: DataFrame
    """The ``doc_id`` and ``text_hash`` (xxhash64) of every document except the first in its component."""


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
    tile_sets: int = SETS_PER_TILE,
) -> JaccardJoin:
    """Link documents (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive ASCII-lowercased words, compared by 64-bit hash. A shorter
    text forms a single shingle; a null or blank text has none and is never linked. ``component_id`` is
    the smallest doc_id in the document's connected component, including its own.

    ``count_links`` adds ``n_links``, the exact number of other documents linked to each document. Exact
    duplicates add no work, but near duplicates are verified pairwise, so the cost is quadratic in cluster size.

    Each input row is a separate document and produces one output row, even if the row or its ID is duplicated.
    Null doc_ids are never chosen to identify a component. Other columns are ignored. ``chunk_bytes`` and
    ``tile_sets`` bound per-task memory and do not affect the components. Empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must lie in (0, 1]"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    corpus = store_corpus(
        documents.select(*_document_key_columns(), "text"), chunk_bytes
    )
    with_row_ids = profile_documents(corpus, shingle_words, min_similarity).withColumn(
        "row", F.monotonically_increasing_id()
    )
    profiles = save(with_row_ids, "profiles", LARGE_ROW_PARQUET_OPTIONS)
    release_materialized(corpus.chunks)

    by_fingerprint = profiles.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    distinct_sets = save(
        by_fingerprint.agg(
            F.min("row").alias("node"), F.min("doc_id").alias("first_id")
        ),
        "classes",
    )
    doc_nodes = save(
        lookup_join(
            profiles.drop("prefix", "shingles"), distinct_sets, ["fingerprint"]
        ),
        "members",
    )
    blocks = _build_blocks(profiles, distinct_sets, tile_sets)
    release_materialized(profiles)
    doc_stats = doc_nodes
    output_cols = [
        "doc_id",
        "n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
    ]
    if count_links:
        doc_stats = with_link_counts(
            doc_nodes,
            blocks.withColumn("tile", F.expr(_HOME_TILE_EXPR)),
            min_similarity,
        )
        output_cols.append("n_links")

    links = _search(_assign_home_tiles(blocks), min_similarity)
    nodes = save(
        label_connected_components(distinct_sets.select("node"), links), "components"
    )
    tiled_blocks = _mark_outliers(blocks, nodes)
    if not tiled_blocks.filter("stray").isEmpty():
        outlier_links = _search(
            _assign_outlier_probes(tiled_blocks, tile_sets), min_similarity
        )
        merged = label_connected_components(
            nodes.selectExpr("node AS own", "component AS node"), outlier_links
        )
        nodes = merged.selectExpr("own AS node", "component")
        links = links.union(outlier_links)
    release_materialized(blocks, tiled_blocks)

    clustered = save(
        lookup_join(doc_stats, nodes.select("node", "component"), ["node"]), "grouped"
    )
    release_materialized(doc_nodes, distinct_sets)
    first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias(
        "first"
    )
    labeled = lookup_join(
        clustered,
        clustered.filter("component IS NOT NULL").groupBy("component").agg(first_doc),
        ["component"],
    )
    return JaccardJoin(
        labeled.selectExpr(*output_cols),
        links.select("doc_a", "doc_b", "similarity").distinct(),
        labeled.filter("first != struct(isnull(doc_id), doc_id, text_hash)").select(
            "doc_id", "text_hash"
        ),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per ``jaccard_join`` component, with all its columns.

    The row with the smallest doc_id is kept, with nulls ordered last. Blank texts never match and are
    retained. Rows with the same ID and text are deduplicated to one arbitrary row.
    """
    duplicates = jaccard_join(documents, shingle_words, threshold).duplicates
    duplicates = duplicates.select(
        F.concat_ws(" ", *duplicates.columns).alias("identity")
    )
    keyed = documents.select(
        F.concat_ws(" ", *_document_key_columns()).alias("identity"),
        F.struct("*").alias("row"),
    )
    # Deduplicating first removes join key skew, and the join reuses that shuffle. The optimizer would
    # push an anti join below the deduplication, shuffling the texts a second time.
    flagged = drop_duplicates_by_key(keyed, ["identity"]).join(
        duplicates.groupBy("identity").count(), "identity", "left"
    )
    return flagged.filter("count IS NULL").select("row.*")


def _document_key_columns() -> tuple[Column, Column]:
    return F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias(
        "text_hash"
    )


def _required_tile_count(tile_sets: int) -> Column:
    """Compute the number of tiles a group needs. A long document counts as several short ones."""
    return F.ceil(F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT)) / tile_sets)


def _build_blocks(
    profiles: DataFrame, distinct_sets: DataFrame, tile_sets: int
) -> DataFrame:
    """Return one row per (``block``, ``node``), with the node's ``shingles`` and the block's number of ``tiles``."""
    candidates = profiles.filter("fingerprint IS NOT NULL").withColumnRenamed(
        "row", "node"
    )
    nodes = lookup_join(
        candidates.select("node", "n_shingles", "prefix"),
        distinct_sets.drop("fingerprint"),
        ["node"],
        "inner",
    )
    postings = nodes.select(
        "node", "first_id", "n_shingles", F.explode("prefix").alias("shingle")
    )
    block_keys = postings.groupBy("shingle").agg(
        F.min("node").alias("block"), F.count("*").alias("nodes")
    )
    assigned = lookup_join(
        postings, block_keys.filter("nodes > 1"), ["shingle"], "inner"
    )
    block_nodes = save(
        assigned.select("block", "node", "first_id", "n_shingles").distinct(),
        "block-rows",
    )
    tile_counts = block_nodes.groupBy("block").agg(
        _required_tile_count(tile_sets).alias("tiles")
    )
    sets = candidates.select("node", "shingles")
    blocks = save(
        lookup_join(
            lookup_join(block_nodes, tile_counts, ["block"], "inner"),
            sets,
            ["node"],
            "inner",
        ),
        "blocks",
    )
    release_materialized(block_nodes)
    return blocks


def _assign_home_tiles(blocks: DataFrame) -> DataFrame:
    """Assign each node to its home tile and replicate sampled bridge nodes to a second tile."""
    bridge_tile = f"if(pmod(hash(node), {_BRIDGE_SAMPLING_INTERVAL}) = 0, pmod(xxhash64(node, block), tiles), {_HOME_TILE_EXPR})"
    return blocks.selectExpr(
        "*",
        f"explode(array_distinct(array({_HOME_TILE_EXPR}, {bridge_tile}))) AS tile",
        "0L AS batch",
        "node AS label",
        *(f"true AS {flag}" for flag in ("stray", "indexed", "probe")),
    )


def _mark_outliers(blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the rows of multi-tile blocks, with their component ``label`` and an outlier flag (``stray``)."""
    labeled = lookup_join(
        blocks.filter("tiles > 1"),
        nodes.selectExpr("node", "component AS label"),
        ["node"],
        "inner",
    )
    component_sizes = labeled.groupBy("block", "label").count()
    largest = component_sizes.groupBy("block").agg(
        F.expr("max(struct(count, label)).label AS largest")
    )
    return save(
        lookup_join(labeled, largest, ["block"], "inner").withColumn(
            "stray", F.expr("label != largest")
        ),
        "tiled",
    )


def _assign_outlier_probes(tiled_blocks: DataFrame, tile_sets: int) -> DataFrame:
    """Split each block's outliers into bounded batches and assign each batch to probe every tile in the block."""
    batch_counts = (
        tiled_blocks.filter("stray")
        .groupBy("block")
        .agg(_required_tile_count(tile_sets).alias("batches"))
    )
    blocks_with_outliers = lookup_join(tiled_blocks, batch_counts, ["block"], "inner")
    index_side = blocks_with_outliers.selectExpr(
        "*",
        f"{_HOME_TILE_EXPR} AS tile",
        "explode(sequence(0L, batches - 1)) AS batch",
        "true AS indexed",
    )
    probe_side = blocks_with_outliers.filter("stray").selectExpr(
        "*",
        "explode(sequence(0L, tiles - 1)) AS tile",
        "pmod(xxhash64(node, block), batches)",
        "false AS indexed",
    )
    return index_side.union(probe_side).withColumn("probe", ~F.col("indexed"))


def _search(seats: DataFrame, threshold: Fraction) -> DataFrame:
    """Find the links in all cells, each with the labels it connects (``a``, ``b``) and its two documents."""
    find_links = partial(_find_cell_links, threshold=threshold)
    return save(
        map_cells(
            seats,
            _CellAssignment,
            ["block", "tile", "batch"],
            "node",
            find_links,
            _LINK_SCHEMA,
        ),
        "links",
    )


def _find_cell_links(
    seats: list[_CellAssignment], threshold: Fraction
) -> Iterator[tuple]:
    """Yield enough verified links to connect all similar nodes in a cell."""
    *_, nodes, doc_ids, labels, is_outlier, is_indexed, is_probe, sets = zip(*seats)
    if not (any(is_indexed) and any(is_probe)):
        return
    tree = CountTree(
        [np.frombuffer(shingles, np.uint64) for shingles in sets],
        np.flatnonzero(is_indexed),
    )
    nodes = np.array(nodes)
    components = np.array(labels)
    in_largest_component = ~np.array(is_outlier)
    for probe in np.flatnonzero(is_probe):
        # Every outlier is also a probe, so outlier pairs only need checking in one direction.
        eligible = (in_largest_component | (nodes < nodes[probe])) & (
            components != components[probe]
        )
        pending = tree.candidates(probe, eligible, threshold) if eligible.any() else ()
        batch_size = 1
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            overlaps = tree.overlaps(probe, batch)
            size_sums = tree.sizes[batch] + tree.sizes[probe]
            for match_index in np.flatnonzero(reaches(overlaps, size_sums, threshold)):
                neighbor = batch[match_index]
                if components[neighbor] != components[probe]:
                    merge_mask = (components == components[neighbor]) | (
                        components == components[probe]
                    )
                    similarity = overlaps[match_index] / (
                        size_sums[match_index] - overlaps[match_index]
                    )
                    yield components[neighbor], components[probe], doc_ids[
                        neighbor
                    ], doc_ids[probe], similarity
                    components[merge_mask] = min(
                        components[neighbor], components[probe]
                    )
            pending = pending[components[pending] != components[probe]]
            batch_size = batch_size * 8
