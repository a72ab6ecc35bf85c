"""Join each seed to its occurrences in earlier documents.

A rare seed is joined to all its earlier occurrences. For a common seed, such as one in boilerplate, that would
produce every pair of documents containing it. Instead, it is joined to its first occurrence only and expanded
into more specific keys, similar to adaptive seeds (Kielbasa et al., 2011):

* It is paired with the shared seed a third of a passage away. A rare pair is joined to all its earlier
  occurrences, and a common pair to the first only.
* Every window of ``min_words`` containing it is also a key. A window is a passage by itself, so joining
  to its first occurrence is enough to detect exact repeats.

A chunk sends only enough occurrences of a key to show it is common. Positions are word offsets within a chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitemerge.llm.common import exchange
from sitemerge.llm.common.arrays import (
    hash_rows,
    sizes_to_offsets,
    ranges,
    run_offsets,
    mark_run_starts,
)
from sitemerge.llm.common.chunks import (
    Chunk,
    Corpus,
    serialize_batch,
    deserialize_chunks,
)
from sitemerge.llm.common.tasks import Columns, map_batches
from sitemerge.llm.passages.alignment import PassageRules

# Key kinds, stored in the two lowest bits of a key and of an encoded query position (the "asker" field).
_RARE, _COMMON, _PAIR, _WINDOW = range(4)

_SEED_KEY_RECORDS = exchange.CompactRecordCodec(
    np.dtype([("key", "<u8"), ("position", "<u4"), ("doc_id", "<i8")])
)
_SEED_MATCH_RECORDS = exchange.CompactRecordCodec(
    np.dtype(
        [("asker", "<u4"), ("position", "<u4"), ("doc_id", "<i8"), ("chunk", "<i8")]
    )
)


class SeedHits(NamedTuple):
    """Seed matches between a chunk and earlier documents, in columnar form."""

    text_start: np.ndarray
    source_chunk: np.ndarray
    source_id: np.ndarray
    start: np.ndarray
    source: np.ndarray
    length: np.ndarray


def join_seeds(
    seeds: Corpus,
    rules: PassageRules,
    process_hits: Callable[[int, SeedHits], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Self-join the output of ``find_shared_seeds`` and call ``process_hits`` with each chunk's number and hits."""
    num_shards = seeds.shards

    def build_requests(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        keys = _keys(chunk, rules)
        sent_keys = keys[_should_send_key(keys, rules)]
        return exchange.shard_of(sent_keys["key"], num_shards), sent_keys

    def build_states(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            ([chunk.number], [serialize_batch(_build_chunk_state(chunk, rules))])
            for batch in batches
            for chunk in deserialize_chunks(batch)
        )

    def process_responses(state: Chunk, matches: np.ndarray) -> Iterable[Columns]:
        unsent_keys, first_occurrences = (
            _SEED_KEY_RECORDS.decode(state.rows[name])[0]
            for name in ("unsent", "firsts")
        )
        matches = np.concatenate(
            [
                matches,
                _resolve_unsent_keys(
                    state.number, unsent_keys, first_occurrences, matches
                ),
            ]
        )
        return process_hits(
            state.number,
            _build_seed_hits(
                matches, state.rows["text_starts"].flatten().to_numpy(), rules
            ),
        )

    responses = exchange.map_shards(
        exchange.scatter_to_shards(seeds, _SEED_KEY_RECORDS, build_requests),
        partial(_match_seeds_in_shard, rules=rules),
        exchange.MESSAGE_SCHEMA,
    )
    chunk_states = Corpus(
        map_batches(seeds.chunks, build_states, "chunk long, rows binary"), num_shards
    )
    return exchange.map_chunks_with_responses(
        chunk_states,
        [exchange.ShardMessages(responses, _SEED_MATCH_RECORDS)],
        process_responses,
        schema,
    )


def _keys(chunk: Chunk, rules: PassageRules) -> np.ndarray:
    """Build all join keys for a chunk's seeds, sorted by key, document and position."""
    column_names = ("step", "text_start", "doc_id", "hash", "common")
    deltas, text_starts, doc_ids, hashes, is_common = (
        chunk.rows[name].to_numpy(False) for name in column_names
    )
    positions = np.cumsum(deltas, dtype=np.uint32)
    rare_idx = np.flatnonzero(~is_common)
    common_idx = np.flatnonzero(is_common)

    def are_separated_by(
        left: np.ndarray, right: np.ndarray, distance: int
    ) -> np.ndarray:
        return (positions[right] - positions[left] == distance) & (
            text_starts[left] == text_starts[right]
        )

    pair_ends = np.searchsorted(positions, positions + rules.pair_distance).clip(
        max=len(positions) - 1
    )
    pair_starts = np.flatnonzero(is_common | is_common[pair_ends])
    pair_starts = pair_starts[
        are_separated_by(pair_starts, pair_ends[pair_starts], rules.pair_distance)
    ]

    last_offset = rules.min_words - rules.seed_words
    common_prefix_sums = sizes_to_offsets(is_common)
    windows = np.arange(max(len(positions) - last_offset, 0))
    windows = windows[
        common_prefix_sums[windows + last_offset + 1] > common_prefix_sums[windows]
    ]
    windows = windows[are_separated_by(windows, windows + last_offset, last_offset)]

    seeds_by_kind = {
        _RARE: (rare_idx, [rare_idx]),
        _COMMON: (common_idx, [common_idx]),
        _PAIR: (pair_starts, [pair_starts, pair_ends[pair_starts]]),
        _WINDOW: (
            windows,
            [
                windows + shift
                for shift in (*range(0, last_offset, rules.seed_words), last_offset)
            ],
        ),
    }
    seed_idx = np.concatenate([starts for starts, _ in seeds_by_kind.values()])
    keys = np.concatenate(
        [
            hash_rows(map(hashes.take, parts)) >> 2 << 2 | kind
            for kind, (_, parts) in seeds_by_kind.items()
        ]
    )
    order = np.lexsort((doc_ids[seed_idx], keys))
    seed_idx, keys = seed_idx[order], keys[order]

    # Repetitive text ("na na na ...") repeats a key at every word. The first and last in each block cover the rest.
    is_block_start = mark_run_starts(
        keys,
        text_starts[seed_idx],
        (positions[seed_idx] - text_starts[seed_idx]) // rules.min_words,
    )
    keep_mask = is_block_start | np.roll(is_block_start, -1) | (keys & 3 == _RARE)
    return np.rec.fromarrays(
        [keys[keep_mask], positions[seed_idx[keep_mask]], doc_ids[seed_idx[keep_mask]]],
        _SEED_KEY_RECORDS.dtype,
    )


def _get_key_kinds(keys: np.ndarray) -> np.ndarray:
    return keys["key"].astype(np.uint32) & 3


def _get_occurrence_limits(keys: np.ndarray, rules: PassageRules) -> np.ndarray:
    """Return the maximum frequency at which each key is still joined to all its earlier occurrences."""
    return np.where(
        np.isin(_get_key_kinds(keys), (_RARE, _PAIR)), rules.common_above, 0
    )


def _should_send_key(keys: np.ndarray, rules: PassageRules) -> np.ndarray:
    return np.arange(len(keys)) - _get_run_start_indices(
        mark_run_starts(keys["key"])
    ) <= _get_occurrence_limits(keys, rules)


def _encode_query_seeds(keys: np.ndarray) -> np.ndarray:
    return keys["position"] << 2 | _get_key_kinds(keys)


def _get_run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    return np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]


def _build_match_records(
    query_seeds: np.ndarray, sources: np.ndarray, chunks: np.ndarray
) -> np.ndarray:
    return np.rec.fromarrays(
        [query_seeds, sources["position"], sources["doc_id"], chunks],
        _SEED_MATCH_RECORDS.dtype,
    )


def _match_seeds_in_shard(
    inbox: exchange.ShardInput, rules: PassageRules
) -> Iterator[Columns]:
    """Build one response message for each chunk that has seed matches in this shard."""
    # Messages arrive in arbitrary order. Sorting by sender breaks ties between rows with the same id.
    order = np.lexsort((inbox.senders, inbox.entries["doc_id"], inbox.entries["key"]))
    keys = inbox.entries[order]
    chunks = inbox.senders[order]
    first_idx = _get_run_start_indices(mark_run_starts(keys["key"]))
    earlier_counts = (
        _get_run_start_indices(mark_run_starts(keys["key"], keys["doc_id"])) - first_idx
    )
    match_counts = np.where(
        np.bincount(first_idx)[first_idx] <= _get_occurrence_limits(keys, rules),
        earlier_counts,
        np.minimum(earlier_counts, 1),
    )
    matched_idx = np.flatnonzero(match_counts)
    matched_idx = matched_idx[np.argsort(chunks[matched_idx], kind="stable")]
    query_idx = np.repeat(matched_idx, match_counts[matched_idx])
    source_idx = ranges(first_idx[matched_idx], match_counts[matched_idx])
    offsets = run_offsets(mark_run_starts(chunks[query_idx]))
    payloads = _SEED_MATCH_RECORDS.encode(
        _build_match_records(
            _encode_query_seeds(keys)[query_idx], keys[source_idx], chunks[source_idx]
        ),
        offsets,
    )
    yield np.full(len(payloads), inbox.shard), chunks[query_idx[offsets[:-1]]], payloads


def _build_chunk_state(chunk: Chunk, rules: PassageRules) -> pa.RecordBatch:
    """Build the state needed to process a chunk's responses: text offsets, unsent keys and their first occurrences."""
    keys = _keys(chunk, rules)
    unsent_idx = np.flatnonzero(~_should_send_key(keys, rules))
    first_idx = _get_run_start_indices(mark_run_starts(keys["key"]))[unsent_idx]
    offsets = np.array([0, len(unsent_idx)])
    encoded = {
        "unsent": _SEED_KEY_RECORDS.encode(keys[unsent_idx], offsets),
        "firsts": _SEED_KEY_RECORDS.encode(keys[first_idx], offsets),
    }
    return pa.record_batch(
        {**encoded, "text_starts": [np.unique(chunk.rows["text_start"].to_numpy())]}
    )


def _resolve_unsent_keys(
    chunk: int,
    unsent_keys: np.ndarray,
    first_occurrences: np.ndarray,
    matches: np.ndarray,
) -> np.ndarray:
    """Match each unsent occurrence of a key to its first occurrence, whether in another chunk or in this one."""
    resolved = _build_match_records(
        _encode_query_seeds(first_occurrences),
        first_occurrences,
        np.full(len(first_occurrences), chunk),
    )
    query_order = np.argsort(matches["asker"])
    has_match = np.isin(resolved["asker"], matches["asker"])
    resolved[has_match] = matches[
        query_order[
            np.searchsorted(matches["asker"][query_order], resolved["asker"][has_match])
        ]
    ]
    resolved["asker"] = _encode_query_seeds(unsent_keys)
    return resolved[resolved["doc_id"] < unsent_keys["doc_id"]]


def _build_seed_hits(
    matches: np.ndarray, text_starts: np.ndarray, rules: PassageRules
) -> SeedHits:
    """Convert match records to seed hits, expanding each seed pair into two hits."""
    pair_idx = np.flatnonzero(matches["asker"] & 3 == _PAIR)
    shifts = np.repeat([0, rules.pair_distance], [len(matches), len(pair_idx)])
    matches = np.concatenate([matches, matches[pair_idx]])
    starts = (matches["asker"] >> 2) + shifts
    return SeedHits(
        text_start=text_starts[np.searchsorted(text_starts, starts, "right") - 1],
        source_chunk=matches["chunk"],
        source_id=matches["doc_id"],
        start=starts,
        source=matches["position"] + shifts,
        length=np.where(
            matches["asker"] & 3 == _WINDOW, rules.min_words, rules.seed_words
        ),
    )
