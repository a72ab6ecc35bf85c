"""A keyed request/response shuffle for tables with one entry per word of the corpus.

Storing each entry as a Spark row would take many times the size of the text. Instead, each chunk
deduplicates its entries and sends one encoded row, a *message*, per *shard* (a range of keys).
A hot key that makes up a third of the corpus therefore costs only one entry per chunk. Each shard
receives all entries for its keys and can respond to each one. Responses are returned in request
order, so they do not need to include a key or document ID.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.llm.common.arrays import (
    from_byte_buffers,
    to_byte_buffers,
    sizes_to_offsets,
    run_offsets,
    mark_run_starts,
)
from sitemerge.llm.common.chunks import Chunk, Corpus, deserialize_chunks
from sitemerge.llm.common.tasks import Columns, map_batches, map_cogroups, map_groups
from sitemerge.operators.frames import union_all

MESSAGE_SCHEMA = "shard int, chunk long, payload binary"


@dataclass(frozen=True)
class Records:
    """Codec that serializes entries of a single NumPy dtype using their in-memory layout."""

    dtype: np.dtype

    def encode(self, entries: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return from_byte_buffers(
            np.ascontiguousarray(entries, self.dtype).view(np.uint8),
            offsets * self.dtype.itemsize,
        )

    def decode(self, payloads: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffers(payloads)
        return data.view(self.dtype), offsets // self.dtype.itemsize


@dataclass(frozen=True)
class CompactRecordCodec:
    """Record codec that omits byte positions that are zero in every entry being encoded.

    Each payload starts with a bitmask of the retained positions.
    """

    dtype: np.dtype

    def encode(self, entries: np.ndarray, offsets: np.ndarray) -> pa.Array:
        byte_matrix = (
            np.ascontiguousarray(entries, self.dtype)
            .view(np.uint8)
            .reshape(-1, self.dtype.itemsize)
        )
        is_used = np.append(True, byte_matrix[:, 1:].any(axis=0))
        mask, separator = (
            pa.scalar(value, pa.large_binary())
            for value in (np.packbits(is_used).tobytes(), b"")
        )
        return pc.binary_join_element_wise(
            mask,
            from_byte_buffers(byte_matrix[:, is_used].ravel(), offsets * is_used.sum()),
            separator,
        )

    def decode(self, payloads: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffers(payloads)
        mask_indices = offsets[:-1, None] + np.arange(-(-self.dtype.itemsize // 8))
        is_used = np.unpackbits(data[mask_indices], axis=1)[
            :, : self.dtype.itemsize
        ].astype(bool)
        entry_counts = (np.diff(offsets) - mask_indices.shape[1]) // is_used.sum(axis=1)
        byte_matrix = np.zeros((entry_counts.sum(), self.dtype.itemsize), np.uint8)
        byte_matrix[np.repeat(is_used, entry_counts, axis=0)] = np.delete(
            data, mask_indices.ravel()
        )
        return byte_matrix.reshape(-1).view(self.dtype), sizes_to_offsets(entry_counts)


@dataclass(frozen=True)
class VarintCodec:
    """Codec for entries of ``width`` unsigned integers, using varints (7 bits per byte) to keep small values compact."""

    width: int

    def encode(self, entries: np.ndarray, offsets: np.ndarray) -> pa.Array:
        values = entries.reshape(-1)
        max_bytes = max(-(-int(values.max(initial=0)).bit_length() // 7), 1)
        varint_bytes = np.empty((len(values), max_bytes), np.uint8)
        is_used = np.ones(varint_bytes.shape, bool)
        for byte_index in range(max_bytes - 1):
            varint_bytes[:, byte_index] = (
                values.astype(np.uint8) & 0x7F | (values > 0x7F).view(np.uint8) << 7
            )
            values = values >> 7
            is_used[:, byte_index + 1] = values != 0
        varint_bytes[:, -1] = values
        data = varint_bytes.reshape(-1).compress(is_used.reshape(-1))
        entry_offsets = np.append(
            0, np.flatnonzero(data < 0x80)[self.width - 1 :: self.width] + 1
        )
        return from_byte_buffers(data, entry_offsets[offsets])

    def decode(self, payloads: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffers(payloads)
        starts = np.append(0, np.flatnonzero(data < 0x80) + 1)
        varint_bytes = data[starts[:-1]]
        values = (varint_bytes & 0x7F).astype(np.uint64)
        pending = np.flatnonzero(varint_bytes >= 0x80)
        byte_index = 1
        while len(pending):
            varint_bytes = data[starts[pending] + byte_index]
            values[pending] |= (varint_bytes & 0x7F).astype(np.uint64) << np.uint64(
                7 * byte_index
            )
            pending = pending.compress(varint_bytes >= 0x80)
            byte_index = byte_index + 1
        return (
            values.reshape(-1, self.width),
            np.searchsorted(starts, offsets) // self.width,
        )


Codec = Records | CompactRecordCodec | VarintCodec


@dataclass(frozen=True)
class ShardMessages:
    rows: DataFrame
    codec: Codec


@dataclass(frozen=True)
class ShardInput:
    """All messages sent to one shard, with their decoded entries."""

    parcels: pa.Table
    entries: np.ndarray
    offsets: np.ndarray
    held: pa.Table | None
    """This shard's rows of the ``side_input`` table, if one was provided."""

    @property
    def shard(self) -> int:
        return self.parcels["shard"][0].as_py()

    @cached_property
    def senders(self) -> np.ndarray:
        """The source chunk ID of each entry."""
        return np.repeat(self.parcels["chunk"].to_numpy(), np.diff(self.offsets))


def shard_of(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into shards. Sorted hashes produce sorted shard IDs."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).astype(
        np.min_scalar_type(num_shards)
    )


def scatter_to_shards(
    corpus: Corpus,
    codec: Codec,
    extract_entries: Callable[[Chunk], tuple[np.ndarray, np.ndarray]],
) -> ShardMessages:
    """Encode each chunk's entries as one message per destination shard.

    ``extract_entries`` must return aligned ``(shard_ids, entries)`` arrays, sorted by ascending shard ID.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in deserialize_chunks(batch):
                shard_ids, entries = extract_entries(chunk)
                offsets = run_offsets(mark_run_starts(shard_ids))
                yield shard_ids[offsets[:-1]], np.full(
                    len(offsets) - 1, chunk.number
                ), codec.encode(entries, offsets)

    return ShardMessages(
        map_batches(
            corpus.chunks.select("chunk", "rows"), encode_partition, MESSAGE_SCHEMA
        ),
        codec,
    )


def map_shards(
    messages: ShardMessages,
    func: Callable[[ShardInput], Iterable[Columns]],
    schema: str,
    side_input: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to each shard's messages. The optional ``side_input`` is cogrouped on its ``shard`` column."""
    codec = messages.codec

    def process_shard(
        shard_messages: pa.Table, side_rows: pa.Table | None = None
    ) -> Iterable[Columns]:
        return func(
            ShardInput(
                shard_messages,
                *codec.decode(shard_messages["payload"].combine_chunks()),
                side_rows,
            )
        )

    if side_input is None:
        return map_groups(messages.rows, ["shard"], process_shard, schema)
    return map_cogroups(messages.rows, side_input, ["shard"], process_shard, schema)


def respond_to_requests(
    requests: ShardMessages,
    codec: Codec,
    handler: Callable[[ShardInput], np.ndarray],
    side_input: DataFrame | None = None,
) -> ShardMessages:
    """Build response messages for the requesting chunks. ``handler`` must return one response per input entry."""

    def build_responses(shard_input: ShardInput) -> Iterator[Columns]:
        payloads = codec.encode(handler(shard_input), shard_input.offsets)
        yield shard_input.parcels["shard"].to_numpy(), shard_input.parcels[
            "chunk"
        ].to_numpy(), payloads

    return ShardMessages(
        map_shards(requests, build_responses, MESSAGE_SCHEMA, side_input), codec
    )


def map_chunks_with_responses(
    corpus: Corpus,
    responses: Sequence[ShardMessages],
    func: Callable[..., Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``func(chunk, *responses)`` for each chunk, passing its decoded responses in request order."""
    codecs = [messages.codec for messages in responses]
    all_responses = union_all(
        messages.rows.withColumn("topic", F.lit(topic))
        for topic, messages in enumerate(responses)
    )

    def process_chunk(chunk_rows: pa.Table, messages: pa.Table) -> Iterable[Columns]:
        (chunk,) = deserialize_chunks(chunk_rows)
        by_topic = (
            messages.filter(pc.equal(messages["topic"], topic)).sort_by("shard")
            for topic in range(len(codecs))
        )
        return func(
            chunk,
            *(
                codec.decode(topic_rows["payload"].combine_chunks())[0]
                for codec, topic_rows in zip(codecs, by_topic)
            ),
        )

    return map_cogroups(
        corpus.chunks.select("chunk", "rows"),
        all_responses,
        ["chunk"],
        process_chunk,
        schema,
    )
