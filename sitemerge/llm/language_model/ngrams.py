"""Build sharded tries from the n-gram counts of one order, and look up a corpus's n-grams in them.

The probability of a word w given a context h is interpolated with the lower-order estimate:

    P(w | h) = c(h w) / (c(h) + T)  +  T / (c(h) + T) * P(w | h without its first word)

This is Witten-Bell smoothing with the number of distinct words following h estimated by Heaps' law,
T = 3 c(h) ** 0.7. Both fractions are stored, and the only context statistic they need is c(h). N-grams
are therefore sharded by context. To avoid skew, frequent contexts, whose counts are known from the
next lower order, are salted by the n-gram's last word and spread over multiple shards.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sitemerge.llm.common import exchange, storage
from sitemerge.llm.common.arrays import (
    hash_rows,
    argsort_by_high_bits,
    run_offsets,
    mark_run_starts,
)
from sitemerge.llm.common.chunks import Chunk, Corpus
from sitemerge.llm.common.tasks import Columns
from sitemerge.llm.language_model.trie import PrefixTree, Trie, encode_trie
from sitemerge.llm.language_model.vocabulary import END_TOKEN_ID

TRIE_SCHEMA = "shard int, file string, ngrams long, bytes long, frequent array<struct<context: long, count: long>>"

_HEAPS_FACTOR, _HEAPS_EXPONENT = 3.0, 0.7
_QUANTISED_VALUE_CODEC = exchange.Records(
    np.dtype([("weight", "u1"), ("probability", "u1")])
)


@dataclass(frozen=True)
class Sharding:
    """Assigns the n-grams of one order to shards."""

    order: int
    shards: int
    limit: int
    """Contexts with a count above this threshold are frequent and get one shard per ``limit`` occurrences."""
    frequent: np.ndarray
    """The hashes of the frequent contexts."""
    counts: np.ndarray

    def find_frequent(
        self, context_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and counts of the frequent contexts in ``context_hashes``."""
        # Prefilter with a bitmap of the high hash bits, which rules out nearly all infrequent contexts.
        shift = np.uint64(64 - (32 * len(self.frequent)).bit_length())
        bitmap = np.zeros(1 << (64 - int(shift)), bool)
        bitmap[self.frequent >> shift] = True
        positions = np.flatnonzero(
            bitmap.take((context_hashes >> shift).view(np.int64))
        )
        match_indices = (
            pc.index_in(context_hashes.take(positions), pa.array(self.frequent))
            .fill_null(-1)
            .to_numpy()
        )
        return positions[match_indices >= 0], self.counts.take(
            match_indices[match_indices >= 0]
        )

    def shard_of(self, context_hashes: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        positions, counts = self.find_frequent(context_hashes)
        salts = np.zeros(len(context_hashes), np.uint64)
        salts[positions] = word_ids.take(positions).astype(np.int64) % (
            counts // self.limit + 1
        )
        return exchange.shard_of(hash_rows([context_hashes ^ salts]), self.shards)


class ChunkNgrams:
    """The distinct n-grams of a batch of texts, sorted by shard. Contexts are left-padded with the end token."""

    def __init__(self, token_ids: pa.Array, sharding: Sharding) -> None:
        columns = [token_ids.flatten().to_numpy()]
        for _ in range(1, sharding.order):
            previous = np.roll(columns[0], 1)
            columns.insert(
                0,
                (
                    previous
                    if len(columns) == 1
                    else np.where(columns[0] == END_TOKEN_ID, END_TOKEN_ID, previous)
                ),
            )
        context_hashes = hash_rows(columns[:-1])
        hashes = hash_rows([~context_hashes ^ columns[-1]])
        shards = sharding.shard_of(context_hashes, columns[-1])
        # A collision in the sorted bits may produce duplicate entries for an n-gram, which is harmless.
        shard_bits = sharding.shards.bit_length()
        self._order = argsort_by_high_bits(
            (shards.astype(np.uint64) << (64 - shard_bits)) | (hashes >> shard_bits)
        )
        self._offsets = run_offsets(mark_run_starts(hashes.take(self._order)))
        self._ngrams = np.column_stack(columns)
        self._shards = shards

    def entries(self, with_counts: bool) -> tuple[np.ndarray, np.ndarray]:
        positions = self._order.take(self._offsets[:-1])
        entries = self._ngrams.take(positions, axis=0)
        if with_counts:
            entries = np.column_stack(
                [entries, np.diff(self._offsets).astype(np.uint32)]
            )
        return self._shards.take(positions), entries

    def by_position(self, entry_values: np.ndarray) -> np.ndarray:
        """Expand per-entry values so that each token gets the value of the n-gram ending at it."""
        values = np.empty(len(self._order), entry_values.dtype)
        values.put(self._order, np.repeat(entry_values, np.diff(self._offsets)))
        return values


def build_tries(corpus: Corpus, sharding: Sharding, folder: str) -> DataFrame:
    """Write one trie per shard from the ``training`` rows and return each trie's metadata and frequent n-grams."""

    def count_ngrams(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        return ChunkNgrams(
            chunk.rows["ids"].filter(chunk.rows["training"]), sharding
        ).entries(with_counts=True)

    def build_shard_trie(shard_input: exchange.ShardInput) -> Iterator[Columns]:
        ngrams = shard_input.entries[:, :-1]
        tree = PrefixTree(ngrams)
        counts = np.bincount(tree.leaf_of_row, shard_input.entries[:, -1])
        context_counts = np.bincount(tree.context_of_leaf, counts)
        salted_rows, global_counts = sharding.find_frequent(hash_rows(ngrams.T[:-1]))
        context_counts[tree.context_of_leaf[tree.leaf_of_row[salted_rows]]] = (
            global_counts
        )
        n_types = _HEAPS_FACTOR * context_counts**_HEAPS_EXPONENT
        content = encode_trie(
            tree,
            n_types / (context_counts + n_types),
            counts / (context_counts + n_types)[tree.context_of_leaf],
        )
        filename = f"{shard_input.shard:06d}-{uuid.uuid4().hex}.trie"
        with storage.create(f"{folder}/{filename}") as file:
            file.write(content)

        rows = np.flatnonzero(
            (counts > sharding.limit).take(tree.leaf_of_row)
            & (ngrams[:, -1] != END_TOKEN_ID)
        )
        frequent = zip(
            hash_rows(ngrams[rows].T).view(np.int64).tolist(),
            map(int, counts[tree.leaf_of_row[rows]]),
        )
        yield [shard_input.shard], [filename], [len(counts)], [len(content)], [
            sorted(set(frequent))
        ]

    return exchange.map_shards(
        exchange.scatter_to_shards(
            corpus, exchange.VarintCodec(sharding.order + 1), count_ngrams
        ),
        build_shard_trie,
        TRIE_SCHEMA,
    )


def query_tries(
    corpus: Corpus, sharding: Sharding, folder: str, tries: DataFrame
) -> exchange.ShardMessages:
    """Look up the quantised ``weight`` and ``probability`` for the entries of each chunk's ``ChunkNgrams``."""

    def get_distinct_ngrams(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        return ChunkNgrams(chunk.rows["ids"], sharding).entries(with_counts=False)

    def look_up_ngrams(shard_input: exchange.ShardInput) -> np.ndarray:
        if not len(shard_input.held):
            return np.rec.fromarrays(
                Trie.nothing_seen(len(shard_input.entries)),
                _QUANTISED_VALUE_CODEC.dtype,
            )
        trie = Trie(
            storage.memory_map_file(f"{folder}/{shard_input.held['file'][0].as_py()}")
        )
        return np.rec.fromarrays(
            trie.look_up(shard_input.entries), _QUANTISED_VALUE_CODEC.dtype
        )

    requests = exchange.scatter_to_shards(
        corpus, exchange.VarintCodec(sharding.order), get_distinct_ngrams
    )
    return exchange.respond_to_requests(
        requests, _QUANTISED_VALUE_CODEC, look_up_ngrams, tries.select("shard", "file")
    )
