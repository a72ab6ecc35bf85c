"""Build the Merkle tree one level at a time.

Each source has a tree over its rows, rooted at the source's *subroot*. Another tree over the subroots
produces the *root*. Every node stores its ``parent`` and its ``slot`` in that parent. One aggregation
pivots each parent's children into a column per slot, and those columns are concatenated and hashed.
Group size is therefore bounded by the fanout, however skewed the sources are.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemerge.llm.common.tasks import freeing_shuffles, save
from sitemerge.operators.frames import union_all
from sitemerge.operators.lookup import lookup_join
from sitemerge.operators.numbering import allocate_ids
from sitemerge.runtime import files
from sitemerge.schema import quoted

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# Source trees are numbered from 0 in source order.
ROOT_TREE_ID = -1

_MANIFEST_FILE = "manifest.json"


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree. Addresses are structs of ``tree``, ``level`` and ``index``; digests are lowercase hex."""

    leaves: DataFrame
    """One row per document: ``doc_id``, ``source``, ``digest``, ``parent`` address and ``slot``."""
    nodes: DataFrame
    """One row per internal node: ``address``, ``digest``, ``parent``, ``slot`` and child digests in ``slot_0``, ..."""
    root: str | None
    columns: Sequence[str]
    fanout: int
    source_levels: int
    """The number of internal node levels in the tallest source tree."""
    root_levels: int

    def write(self, folder: str) -> None:
        """Write the manifest to a new folder. It cannot be read until the write completes."""
        self.leaves.write.parquet(f"{folder}/leaves")
        self.nodes.write.parquet(f"{folder}/nodes")
        metadata = {
            name: value
            for name, value in vars(self).items()
            if not isinstance(value, DataFrame)
        }
        files.create_text_file(
            self.leaves.sparkSession,
            f"{folder}/{_MANIFEST_FILE}",
            json.dumps(metadata, indent=1),
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Manifest:
        metadata = json.loads(files.read_text(spark, f"{folder}/{_MANIFEST_FILE}"))
        return cls(
            spark.read.parquet(f"{folder}/leaves"),
            spark.read.parquet(f"{folder}/nodes"),
            **metadata,
        )


def slot_columns(fanout: int) -> list[str]:
    return [f"slot_{slot}" for slot in range(fanout)]


def leaf_digest(columns: Sequence[str] = DOCUMENT_COLUMNS) -> Column:
    """Return the SHA-256 of a row, encoding each column as ``<byte length>:<value>``, or ``-`` if null."""
    values = (F.col(quoted(column)).cast("string") for column in columns)
    fields = (
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )
        for value in values
    )
    return F.sha2(F.concat(*fields), 256)


def build_manifest(
    documents: DataFrame, columns: Sequence[str] = DOCUMENT_COLUMNS, fanout: int = 16
) -> Manifest:
    """Build a manifest for documents with a ``doc_id`` and a ``source``. Only ``columns`` are hashed.

    Each source's leaves are sorted by ``doc_id``. Every group of ``fanout`` consecutive nodes is replaced by the
    SHA-256 of its concatenated hex digests until one node remains. A final partial group is hashed too, even if
    it has a single node. The subroots, in byte order of source, are combined into the root the same way.

    Null sources are grouped together, and nulls sort first. Ties on id are broken by digest, and duplicate
    rows each get a leaf, so the root is independent of row order. Texts are hashed in full regardless of
    length, and an empty string hashes differently from null. Empty input gives a manifest whose root is None.
    """
    if fanout < 2:
        raise ValueError("the fanout must be at least 2")
    # Wrap the source in a struct to make it a null-safe join key.
    source_key = F.struct(F.col("source").cast("string").alias("name")).alias("source")
    digests = documents.select(
        source_key, F.col("doc_id").cast("long"), leaf_digest(columns).alias("digest")
    )
    numbered = _numbered(
        save(digests, "digests"), ["source", "doc_id", "digest"], "number"
    )
    source_ranges = numbered.groupBy("source").agg(
        F.min("number").alias("first"), F.count("*").alias("width")
    )
    sources = _numbered(source_ranges, ["source"], "tree")
    source_count, max_width = sources.agg(F.count("*"), F.max("width")).first()

    leaves = lookup_join(numbered, sources, ["source"], "inner").selectExpr(
        "doc_id",
        "source.name AS source",
        "digest",
        "tree",
        "0 AS level",
        "number - first AS index",
        "width",
    )
    source_levels = _build_levels(
        save(_with_parent(leaves, fanout, source_count), "leaves"),
        max_width or 0,
        fanout,
        source_count,
    )
    subroots = union_all(
        level.filter("width = 1").select("tree", "digest") for level in source_levels
    ).selectExpr(
        "digest",
        f"{ROOT_TREE_ID}L AS tree",
        "0 AS level",
        "tree AS index",
        f"{source_count}L AS width",
    )
    root_levels = _build_levels(
        _with_parent(subroots, fanout, source_count), source_count, fanout, source_count
    )

    # Pivoting an empty DataFrame provides the schema even when there are no internal nodes.
    internal_levels = [
        _build_parent_level(source_levels[0].limit(0), fanout, source_count),
        *source_levels[1:],
        *root_levels[1:],
    ]
    address = F.struct("tree", "level", "index").alias("address")
    return Manifest(
        leaves=source_levels[0].select("doc_id", "source", "digest", "parent", "slot"),
        nodes=union_all(internal_levels).select(
            address, "digest", "parent", "slot", *slot_columns(fanout)
        ),
        root=root_levels[-1].agg(F.max("digest")).first()[0],
        columns=list(columns),
        fanout=fanout,
        source_levels=len(source_levels) - 1,
        root_levels=len(root_levels) - 1,
    )


def _numbered(df: DataFrame, order_by: Sequence[str], output_column: str) -> DataFrame:
    with freeing_shuffles(df.sparkSession):
        return allocate_ids(
            df, order_by, df.sparkSession.range(0), output_column
        ).withColumn(output_column, F.col(output_column) - 1)


def _build_levels(
    leaves: DataFrame, max_width: int, fanout: int, source_count: int
) -> list[DataFrame]:
    """Build the levels of one or more trees from ``leaves`` up. ``width`` is a tree's node count at each level."""
    levels = [leaves]
    while max_width > 1:
        levels.append(
            save(
                _build_parent_level(
                    levels[-1].filter("width > 1"), fanout, source_count
                ),
                "level",
            )
        )
        max_width = -(-max_width // fanout)
    return levels


def _build_parent_level(
    children: DataFrame, fanout: int, source_count: int
) -> DataFrame:
    slots = slot_columns(fanout)
    pivot_exprs = (
        F.max(F.when(F.col("slot") == slot, F.col("digest"))).alias(name)
        for slot, name in enumerate(slots)
    )
    parents = children.groupBy("parent", "width").agg(*pivot_exprs)
    width = F.expr(f"(width + {fanout - 1}) DIV {fanout} AS width")
    digest = F.sha2(F.concat_ws("", *slots), 256).alias("digest")
    return _with_parent(
        parents.select("parent.*", width, digest, *slots), fanout, source_count
    )


def _with_parent(nodes: DataFrame, fanout: int, source_count: int) -> DataFrame:
    """Add ``parent`` and ``slot``. Subroots attach to the root tree by source index. Only the root has no parent."""
    return nodes.selectExpr(
        "*",
        f"""CASE
            WHEN width > 1 THEN struct(tree, level + 1 AS level, index DIV {fanout} AS index)
            WHEN tree != {ROOT_TREE_ID} AND {source_count} > 1
                THEN struct({ROOT_TREE_ID}L AS tree, 1 AS level, tree DIV {fanout} AS index)
        END AS parent""",
        f"int(if(width > 1, index, tree) % {fanout}) AS slot",
    )
