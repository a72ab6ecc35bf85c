"""Batch k-nearest-neighbour search over a sharded vector index. Queries are shuffled; shards are read in place.

Each query first searches its nearest cell. The k-th highest score in that cell determines the stopping
distance, and a second pass searches only the remaining cells whose bounding box is within that distance.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.llm.common.tasks import Columns, map_batches, save
from sitemerge.llm.neighbours.projection_index import Projection
from sitemerge.llm.neighbours.shards import (
    build_shards,
    split_by_dimensions,
    to_embedding_matrix,
    read_shard,
)
from sitemerge.operators.lookup import lookup_join
from sitemerge.runtime.scratch import release_materialized

# Maps a query vector and its inner product threshold to the cells to search.
QueryRouter = Callable[[np.ndarray, float], np.ndarray]

_ROUTING_BATCH_SIZE = 256


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    projections: int = 16,
    confidence: float = 0.97,
    seed: int = 0,
    *,
    shard_rows: int = 16_384,
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query.

    Both inputs must have ``vec_id`` and ``embedding`` columns. Every vector is indexed, and each of the
    true top ``k`` neighbours is found with a probability of at least ``confidence``. The output columns
    are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the exact inner product in double
    precision). Ties are broken by the smaller id, and a query never matches its own id.

    Rows are dropped if their id is null, or their vector is null, empty, all zeros, or has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    Only vectors of the same dimension are compared, and other columns are ignored. If either input is
    empty, the result is empty. Each task holds about ``shard_rows`` vectors in memory at a time.
    """
    if k < 1 or projections < 1 or not 0 < confidence < 1:
        raise ValueError(
            "k and projections must be positive, and the confidence must lie in (0, 1)"
        )
    vectors = save(_filter_valid_vectors(vectors), "vectors")
    queries = save(_filter_valid_vectors(queries), "queries")
    norm = F.expr(
        "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * double(x)))"
    )
    vector_count, max_norm = vectors.agg(F.count("*"), F.max(norm)).first()
    if not vector_count:
        return _best(
            vectors.selectExpr("vec_id AS query_id", "vec_id", "double(NULL) AS score"),
            k,
        )
    projection = Projection(projections, confidence, seed, max_norm)
    shards, cells = build_shards(vectors, vector_count, projection, shard_rows)
    release_materialized(vectors)

    def route_to_nearest_cell(query: np.ndarray, score_threshold: float) -> np.ndarray:
        return cells.nearest(projection.of_query(query))

    def route_to_remaining_cells(
        query: np.ndarray, score_threshold: float
    ) -> np.ndarray:
        projected_query = projection.of_query(query)
        candidates = cells.within(
            projected_query,
            projection.stopping_distance(score_threshold, np.linalg.norm(query)),
        )
        return candidates[candidates != cells.nearest(projected_query)]

    def route_and_search(queries_df: DataFrame, route: QueryRouter) -> DataFrame:
        return _search(
            _route_queries_to_shards(queries_df, route, shards), projection, k
        )

    first_pass = save(
        _best(
            route_and_search(
                queries.withColumn("to_beat", F.lit(-math.inf)), route_to_nearest_cell
            ),
            k,
        ),
        "first-found",
    )
    thresholds = first_pass.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS to_beat"
    )
    queries_with_thresholds = queries.join(thresholds, "vec_id", "left").fillna(
        {"to_beat": -math.inf}
    )
    return _best(
        first_pass.drop("rank").union(
            route_and_search(queries_with_thresholds, route_to_remaining_cells)
        ),
        k,
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    all_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid = rows.select(F.col("vec_id").cast("long"), "embedding").filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)"
    )
    ranked = valid.selectExpr(
        "*", "row_number() OVER (PARTITION BY vec_id ORDER BY embedding) AS copy"
    )
    return ranked.filter("copy = 1").drop("copy")


def _route_queries_to_shards(
    queries: DataFrame, route: QueryRouter, shards: DataFrame
) -> DataFrame:
    """Return one row per query and shard ``location``, covering the cells that ``route`` selects for the query."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_by_dimensions(batches):
            for chunk in (
                batch.slice(start, _ROUTING_BATCH_SIZE)
                for start in range(0, len(batch), _ROUTING_BATCH_SIZE)
            ):
                yield *chunk.columns, list(
                    map(
                        route,
                        to_embedding_matrix(chunk).astype(np.float64),
                        chunk["to_beat"].to_numpy(),
                    )
                )

    routed = map_batches(
        queries, route_batches, f"{queries.schema.toDDL()}, cells array<int>"
    )
    query_cells = routed.selectExpr(
        *queries.columns, "size(embedding) AS dimensions", "explode(cells) AS cell"
    )
    return lookup_join(query_cells, shards, ["cell", "dimensions"], "inner")


def _search(visits: DataFrame, projection: Projection, k: int) -> DataFrame:
    """Return scored candidates for each query-shard pair in ``visits``.

    Range partitioning balances the load even when queries are skewed towards a few shards.
    Each task reads each of its shards once.
    """

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        load_index = functools.lru_cache(maxsize=1)(read_shard)
        for batch in split_by_dimensions(batches):
            query_ids = batch["vec_id"].to_numpy()
            thresholds = batch["to_beat"].to_numpy()
            requests = zip(
                batch["location"].to_pylist(),
                query_ids,
                to_embedding_matrix(batch).astype(np.float64),
                thresholds,
            )
            ids, scores, _ = zip(
                *(
                    load_index(location, projection).search(*query, k, threshold)
                    for location, *query, threshold in requests
                )
            )
            yield np.repeat(query_ids, list(map(len, ids))), np.concatenate(
                ids
            ), np.concatenate(scores)

    # Each row is small but expensive to process, so small partitions must not be coalesced.
    num_partitions = int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_visits = visits.repartitionByRange(
        num_partitions, "location", "vec_id"
    ).sortWithinPartitions("location")
    return map_batches(
        sorted_visits, search_batches, "query_id long, vec_id long, score double"
    )


def _best(candidates: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        F.col("rank") <= k
    )
