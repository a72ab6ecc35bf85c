"""Find seeds that occur in multiple documents, in regions dense enough to contain a passage.

Every k-mer in the corpus is counted using a four-byte key. Only those that pass this prefilter reach the
seed join, where each takes five times as much space.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sitemerge.llm.common import exchange
from sitemerge.llm.common.arrays import sizes_to_offsets, ranges, dense_rank_values
from sitemerge.llm.common.chunks import Chunk, Corpus, serialize_batch
from sitemerge.llm.common.tasks import LARGE_ROW_PARQUET_OPTIONS, Columns, save
from sitemerge.llm.common.words import HashedWords, hash_windows
from sitemerge.llm.passages.alignment import PassageRules

# Short keys are sufficient: a hash collision only causes a false positive, which the seed join filters out.
_KMER_KEY_RECORDS = exchange.Records(np.dtype("<u4"))
_KMER_COUNT_RECORDS = exchange.VarintCodec(1)


class _Kmers(NamedTuple):
    """All k-mers in a chunk. The first four fields have one value per k-mer, the others one per distinct key."""

    rows: np.ndarray
    positions: np.ndarray
    hashes: np.ndarray
    key: np.ndarray
    keys: np.ndarray
    """Distinct keys in ascending order, with the shard number in the upper 32 bits."""
    counts: np.ndarray
    """Occurrences per key, capped at ``common_above + 1``, which is enough to identify common keys."""


def find_shared_seeds(corpus: Corpus, rules: PassageRules) -> Corpus:
    """Return the seeds in each chunk that could belong to a passage or its source, ordered by position.

    Each seed has a ``step`` (word offset from the previous seed), the ``text_start`` and ``doc_id`` of its text,
    a ``hash`` and a ``common`` flag.
    """
    num_shards = corpus.shards

    def build_requests(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        kmers = _extract_kmers(HashedWords.split(chunk.rows["text"]), num_shards, rules)
        sent_keys = np.repeat(kmers.keys, kmers.counts)
        return (sent_keys >> np.uint64(32)).astype(np.int32), sent_keys.astype(
            np.uint32
        )

    def count_keys(inbox: exchange.ShardInput) -> np.ndarray:
        _, key_idx = dense_rank_values(inbox.entries)
        return np.minimum(np.bincount(key_idx), rules.common_above + 2)[key_idx]

    def select_seeds(chunk: Chunk, responses: np.ndarray) -> Iterator[Columns]:
        words = HashedWords.split(chunk.rows["text"])
        rows, positions, hashes, key_idx, keys, local_counts = _extract_kmers(
            words, num_shards, rules
        )
        global_counts = responses[sizes_to_offsets(local_counts)[:-1], 0].astype(
            np.int64
        )
        doc_ids = chunk.rows["doc_id"].to_numpy()[rows]
        doc_id_by_key = np.empty(len(keys), np.int64)
        is_shared = global_counts > local_counts
        doc_id_by_key[key_idx] = doc_ids
        is_shared[key_idx[doc_id_by_key[key_idx] != doc_ids]] = True
        seed_idx = np.flatnonzero(is_shared[key_idx])
        seed_idx = seed_idx[
            _is_in_dense_region(positions[seed_idx], rows[seed_idx], rules)
        ]
        seeds = {
            "step": np.diff(positions[seed_idx], prepend=0).astype(np.uint32),
            "text_start": words.offsets[rows[seed_idx]].astype(np.uint32),
            "doc_id": doc_ids[seed_idx],
            "hash": hashes[seed_idx],
            "common": global_counts[key_idx[seed_idx]] > rules.common_above,
        }
        yield [chunk.number], [serialize_batch(pa.record_batch(seeds))]

    responses = exchange.respond_to_requests(
        exchange.scatter_to_shards(corpus, _KMER_KEY_RECORDS, build_requests),
        _KMER_COUNT_RECORDS,
        count_keys,
    )
    seeds = exchange.map_chunks_with_responses(
        corpus, [responses], select_seeds, "chunk long, rows binary"
    )
    return Corpus(save(seeds, "seeds", LARGE_ROW_PARQUET_OPTIONS), num_shards)


def _extract_kmers(words: HashedWords, num_shards: int, rules: PassageRules) -> _Kmers:
    kmers_per_text = np.maximum(words.sizes - rules.seed_words + 1, 0)
    positions = ranges(words.offsets[:-1], kmers_per_text)
    hashes = hash_windows(words.hashes, rules.seed_words)[positions]
    shard_ids = exchange.shard_of(hashes, num_shards).astype(np.uint64)
    keys, key_idx = dense_rank_values(
        shard_ids << np.uint64(32) | hashes.astype(np.uint32)
    )
    counts = np.minimum(np.bincount(key_idx), rules.common_above + 1)
    return _Kmers(
        np.repeat(np.arange(len(kmers_per_text)), kmers_per_text),
        positions,
        hashes,
        key_idx,
        keys,
        counts,
    )


def _is_in_dense_region(
    positions: np.ndarray, rows: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Return a mask of the shared k-mers that could be in a passage, given their ascending ``positions`` and ``rows``.

    An edit destroys at most k shared k-mers in either text (Jokinen and Ukkonen, 1991). This gives a lower bound on
    their count and density in both a passage and its source, so the filter has no false negatives.
    """
    k = rules.seed_words
    min_shared = rules.least_shared(k)
    max_loss_rate = k * (1 - rules.min_identity)
    if len(positions) < min_shared:
        return np.zeros(len(positions), bool)
    indices = np.arange(len(positions))
    gains = 1 - (1 - max_loss_rate) * np.diff(positions)
    is_text_boundary = np.diff(rows) != 0
    max_kmers_per_text = np.diff(
        np.flatnonzero(is_text_boundary), prepend=-1, append=len(is_text_boundary)
    ).max()
    gains[is_text_boundary] = 0
    prefix_scores = np.append(0, np.cumsum(gains))
    # The penalty at each text boundary exceeds any single text's total gain. The 0.01 allows for rounding errors.
    prefix_scores[1:] -= np.cumsum(is_text_boundary) * 2 * (max_kmers_per_text + k)
    suffix_max = np.maximum.accumulate(prefix_scores[::-1])[::-1]
    ends = np.searchsorted(
        -suffix_max, k * max_loss_rate + 0.01 - prefix_scores, "right"
    )
    return (
        np.maximum.accumulate(np.where(ends - indices >= min_shared, ends, 0)) > indices
    )
