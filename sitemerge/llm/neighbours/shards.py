"""Sharded vector index: a kd-tree whose top levels partition vectors into cells and whose subtrees are stored as shards.

The top levels are fitted to a sample. Each cell's bounding box is computed from all its vectors, so a poor
sample affects speed but not recall. Oversized cells, such as those with many duplicate vectors, are
hash-partitioned by id into several shards. Each shard is indexed once and written to a file that tasks read directly.
"""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.llm.common import storage
from sitemerge.llm.common.tasks import Columns, map_batches, map_groups, save
from sitemerge.llm.neighbours.projection_index import (
    KdTree,
    Projection,
    ProjectionIndex,
)
from sitemerge.operators.lookup import lookup_join
from sitemerge.runtime.files import qualify_path
from sitemerge.runtime.scratch import new_scratch_folder, release_materialized

# These limit the sample to about half a million projected points, and the bounding boxes in each task to a few megabytes.
MAX_CELL_LEVELS = 14
SAMPLES_PER_CELL = 32


@dataclass(frozen=True)
class Cells:
    """The non-empty cells: their ids (``numbers``), and their projected bounding boxes and centres, one row per cell."""

    numbers: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    centres: np.ndarray

    def nearest(self, point: np.ndarray) -> np.ndarray:
        return self.numbers[[np.square(self.centres - point).sum(axis=1).argmin()]]

    def within(self, point: np.ndarray, squared_distance: float) -> np.ndarray:
        return self.numbers[
            np.square(point.clip(self.lower, self.upper) - point).sum(axis=1)
            <= squared_distance
        ]


def build_shards(
    vectors: DataFrame, num_vectors: int, projection: Projection, shard_rows: int
) -> tuple[DataFrame, Cells]:
    """Write the index shards. Return their metadata (``cell``, ``dimensions``, ``location``) and the cells."""
    levels = min(
        math.ceil(math.log2(max(num_vectors / shard_rows, 1))), MAX_CELL_LEVELS
    )
    sample = vectors.sample(
        min(max(SAMPLES_PER_CELL << levels, 4096) / num_vectors, 1.0), seed=0
    )
    split_axes, split_values = _fit_splits(
        _collect_projections(sample, projection), levels
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_by_dimensions(batches):
            points = projection.of_vectors(to_embedding_matrix(batch))
            nodes = np.ones(len(batch), np.int32)
            for _ in range(levels):
                nodes = 2 * nodes + (
                    points[np.arange(len(batch)), split_axes[nodes]]
                    > split_values[nodes]
                )
            yield *batch.columns, nodes

    def write_shard(table: pa.Table) -> Iterator[Columns]:
        table, location = table.sort_by("vec_id"), f"{shard_dir}/{uuid.uuid4().hex}.npz"
        points = projection.of_vectors(to_embedding_matrix(table))
        buffer = io.BytesIO()
        np.savez(
            buffer,
            ids=table["vec_id"].to_numpy(),
            vectors=to_embedding_matrix(table),
            **KdTree(points).arrays(),
        )
        with storage.create(location) as file:
            file.write(buffer.getbuffer())
        stats = (
            stat.tolist()
            for stat in (points.min(axis=0), points.max(axis=0), points.mean(axis=0))
        )
        yield (
            [value]
            for value in (
                table["cell"][0].as_py(),
                table["dimensions"][0].as_py(),
                location,
                *stats,
            )
        )

    spark = vectors.sparkSession
    shard_dir = qualify_path(spark, new_scratch_folder(spark, "shards"))
    assigned = save(
        map_batches(vectors, assign_cells, f"{vectors.schema.toDDL()}, cell int"),
        "placed",
    )
    shard_counts = assigned.groupBy("cell").agg(
        F.ceil(F.count("*") / shard_rows).alias("parts")
    )
    salted = lookup_join(assigned, shard_counts, ["cell"], "inner").selectExpr(
        *assigned.columns,
        "size(embedding) AS dimensions",
        "pmod(xxhash64(vec_id), parts) AS part",
    )
    schema = "cell int, dimensions int, location string, lower array<float>, upper array<float>, centre array<float>"
    shards = save(
        map_groups(salted, ["cell", "dimensions", "part"], write_shard, schema),
        "shards",
    )
    release_materialized(assigned)
    return shards.select("cell", "dimensions", "location"), _collect_cells(
        shards, projection.count + 1
    )


def read_shard(location: str, projection: Projection) -> ProjectionIndex:
    with storage.open_random_access(location) as file:
        arrays = dict(np.load(io.BytesIO(file.read())))
    return ProjectionIndex(
        arrays.pop("ids"), arrays.pop("vectors"), projection, KdTree.from_arrays(arrays)
    )


def split_by_dimensions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["embedding"].value_lengths().to_numpy()
        yield from (batch.filter(sizes == size) for size in np.unique(sizes))


def to_embedding_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(batch["embedding"])).reshape(len(batch), -1)


def _collect_projections(vectors: DataFrame, projection: Projection) -> np.ndarray:
    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            [[projection.of_vectors(to_embedding_matrix(batch)).tobytes()]]
            for batch in split_by_dimensions(batches)
        )

    packed = b"".join(
        points
        for (points,) in map_batches(
            vectors, project_batches, "points binary"
        ).collect()
    )
    return np.frombuffer(packed, np.float32).reshape(-1, projection.count + 1)


def _fit_splits(points: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-variance axis and its median. The root is node 1; node n has children 2n and 2n + 1."""
    split_axes = np.zeros(1 << levels, np.int64)
    split_values = np.zeros(1 << levels, np.float32)
    points_by_node = {1: points}
    for node in range(1, 1 << levels):
        node_points = points_by_node.pop(node)
        if len(node_points):
            split_axes[node] = node_points.var(axis=0).argmax()
            split_values[node] = np.median(node_points[:, split_axes[node]])
        right_mask = node_points[:, split_axes[node]] > split_values[node]
        points_by_node[2 * node], points_by_node[2 * node + 1] = (
            node_points[~right_mask],
            node_points[right_mask],
        )
    return split_axes, split_values


def _collect_cells(shards: DataFrame, num_axes: int) -> Cells:
    agg_exprs = (
        F.expr(
            f"array({', '.join(f'{function}({column}[{axis}])' for axis in range(num_axes))})"
        )
        for function, column in (("min", "lower"), ("max", "upper"), ("avg", "centre"))
    )
    return Cells(
        *map(np.array, zip(*sorted(shards.groupBy("cell").agg(*agg_exprs).collect())))
    )
