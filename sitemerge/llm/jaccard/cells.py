"""Process many small groups of rows (cells) without the overhead of one Python UDF call per group."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from sitemerge.llm.common.tasks import Columns, map_batches

_ROWS_PER_BATCH = 10_000


def map_cells(
    df: DataFrame,
    row_type: type[NamedTuple],
    cell_keys: Sequence[str],
    sort_col: str,
    func: Callable[[list], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Group by ``cell_keys`` and apply ``func`` to each cell, as a list of ``row_type`` tuples sorted by ``sort_col``.

    The caller must bound the cell size.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row_type(*row)
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        results = (
            result
            for _, cell_rows in groupby(rows, attrgetter(*cell_keys))
            for result in func(list(cell_rows))
        )
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield zip(*output_rows)

    partitioned = (
        df.select(*row_type._fields)
        .repartition(*cell_keys)
        .sortWithinPartitions(*cell_keys, sort_col)
    )
    return map_batches(partitioned, process_partition, schema)
