"""Store a corpus as chunks: groups of whole documents with a few megabytes of text each.

A chunk is the unit a task loads into memory, and its ID is the key used to route corpus-wide
statistics back to it (see ``exchange``). Chunks are materialized to shared storage before use,
so a retried task reads the same documents for the same chunk ID.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.llm.common.arrays import sizes_to_offsets, run_offsets, mark_run_starts
from sitemerge.llm.common.tasks import (
    LARGE_ROW_PARQUET_OPTIONS,
    Columns,
    map_batches,
    save,
)
from sitemerge.llm.common.words import HashedWords

CHUNK_BYTES = 4 << 20

_BYTES_PER_ROW = 16


@dataclass(frozen=True)
class Chunk:
    number: int
    rows: pa.RecordBatch


@dataclass(frozen=True)
class Corpus:
    chunks: DataFrame
    """One row per chunk, with its ID (``chunk``) and serialized record batch (``rows``)."""
    shards: int
    """Number of shards for a table with one entry per word, chosen so each shard is about the size of a chunk."""


def store_corpus(
    documents: DataFrame, chunk_bytes: int = CHUNK_BYTES, as_words: bool = False
) -> Corpus:
    """Materialize rows with a ``text`` column as chunks.

    Documents are never split, so a long document can push its chunk over ``chunk_bytes``.
    If ``as_words`` is set, ``text`` is replaced by a ``words`` column (see ``HashedWords.from_lists``).
    """

    def serialize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches_by_text_size(batches, chunk_bytes):
            yield [serialize_batch(_split(batch) if as_words else batch)], [
                batch.nbytes
            ]

    serialized = map_batches(documents, serialize_partition, "rows binary, size long")
    chunks = save(
        serialized.withColumn("chunk", F.monotonically_increasing_id()),
        "chunks",
        LARGE_ROW_PARQUET_OPTIONS,
    )
    total_bytes = chunks.agg(F.sum("size")).first()[0] or 1
    return Corpus(chunks, math.ceil(total_bytes / chunk_bytes))


def _split(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.drop_columns("text").append_column(
        "words", HashedWords.split(batch["text"]).as_lists()
    )


def slice_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``target_bytes`` of ``text``, not counting each slice's last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        boundaries = run_offsets(
            mark_run_starts(sizes_to_offsets(sizes)[:-1] // target_bytes)
        )
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_chunks(chunk_rows: pa.RecordBatch | pa.Table) -> Iterator[Chunk]:
    """Deserialize rows of ``Corpus.chunks`` into ``Chunk`` objects."""
    for chunk_id, payload in zip(chunk_rows["chunk"].to_pylist(), chunk_rows["rows"]):
        yield Chunk(chunk_id, pa.ipc.open_stream(payload.as_py()).read_next_batch())
