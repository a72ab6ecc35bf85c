"""Assign word ids by descending frequency and encode the corpus with them.

Frequent words get small ids, which keeps shard messages and tries small. It also makes a word's count a
step function of its id. N tokens have at most sqrt(2 N) distinct counts, so that function fits in every
task's memory regardless of vocabulary size. The words themselves stay in a distributed table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.llm.common import exchange
from sitemerge.llm.common.arrays import factorize, sizes_to_offsets
from sitemerge.llm.common.chunks import Chunk, Corpus, serialize_batch
from sitemerge.llm.common.tasks import LARGE_ROW_PARQUET_OPTIONS, Columns, save
from sitemerge.llm.common.words import HashedWords
from sitemerge.operators.numbering import allocate_ids

END_TOKEN_ID = 0

_WORD_COUNT_CODEC = exchange.Records(np.dtype([("word", "<u8"), ("count", "<u4")]))
_WORD_HASH_CODEC = exchange.Records(np.dtype("<u8"))
_WORD_ID_CODEC = exchange.VarintCodec(1)
_PSEUDO_COUNT = 0.1
_ID_LOOKUP_TABLE_SIZE = 1 << 16


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded counts: the run starting at ``first_ids[i]`` has ``counts[i]``. Unknown words get the last id."""

    first_ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame, n_texts: int) -> Unigrams:
        histogram = sorted(
            vocabulary.groupBy("count").agg(F.count("*")).collect(), reverse=True
        )
        run_lengths = np.array([1, *(n_words for _, n_words in histogram)])
        return cls(
            sizes_to_offsets(run_lengths),
            np.array([n_texts, *(count for count, _ in histogram), 0]),
        )

    @property
    def unknown(self) -> int:
        return int(self.first_ids[-1])

    @property
    def tokens(self) -> int:
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Return each id's count. Most tokens have small ids, for which a lookup table is faster than binary search."""
        counts = self._search(np.arange(_ID_LOOKUP_TABLE_SIZE)).take(
            ids.astype(np.int64), mode="clip"
        )
        rare_positions = np.flatnonzero(ids >= _ID_LOOKUP_TABLE_SIZE)
        counts[rare_positions] = self._search(ids.take(rare_positions))
        return counts

    def _search(self, ids: np.ndarray) -> np.ndarray:
        return self.counts.take(np.searchsorted(self.first_ids, ids, "right") - 1)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return probabilities with additive smoothing over the vocabulary plus one entry for all unknown words."""
        vocabulary_size = self.unknown if self.tokens else 0
        return (counts + _PSEUDO_COUNT) / (
            self.tokens + _PSEUDO_COUNT * (vocabulary_size + 1)
        )


def count_words(corpus: Corpus) -> DataFrame:
    """Build the vocabulary from the ``training`` rows: ``word`` (hash), ``count`` and ``id`` (starting at 1)."""
    n_shards = corpus.shards

    def count_chunk_words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        words = HashedWords.from_lists(
            chunk.rows["words"].filter(chunk.rows["training"])
        )
        counts = np.bincount(words.codes, minlength=len(words.distinct))
        sort_order = np.argsort(words.distinct)
        seen_codes = sort_order.compress(counts[sort_order] > 0)
        entries = np.rec.fromarrays(
            [words.distinct[seen_codes], counts[seen_codes]], _WORD_COUNT_CODEC.dtype
        )
        return exchange.shard_of(words.distinct[seen_codes], n_shards), entries

    def sum_counts(shard_input: exchange.ShardInput) -> Iterator[Columns]:
        word_hashes, codes = factorize(
            np.ascontiguousarray(shard_input.entries["word"])
        )
        yield word_hashes.view(np.int64), np.bincount(
            codes, shard_input.entries["count"]
        ).astype(np.int64)

    partial_counts = exchange.scatter_to_shards(
        corpus, _WORD_COUNT_CODEC, count_chunk_words
    )
    word_counts = save(
        exchange.map_shards(partial_counts, sum_counts, "word long, count long"),
        "word-counts",
    )
    reserved_ids = word_counts.sparkSession.range(END_TOKEN_ID + 1, numPartitions=1)
    ranked = allocate_ids(
        word_counts.withColumn("rarity", -F.col("count")),
        ["rarity", "word"],
        reserved_ids,
        "id",
    )
    return ranked.drop("rarity")


def encode_corpus(corpus: Corpus, vocabulary: DataFrame, unknown_id: int) -> Corpus:
    """Replace ``words`` with ``ids`` in every chunk, appending the end token to each text."""
    n_shards = corpus.shards
    sharded_vocabulary = vocabulary.selectExpr(
        "word",
        "id",
        f"int(shiftright(shiftrightunsigned(word, 32) * {n_shards}, 32)) AS shard",
    )

    def get_distinct_words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        word_hashes = np.sort(HashedWords.from_lists(chunk.rows["words"]).distinct)
        return exchange.shard_of(word_hashes, n_shards), word_hashes

    def look_up_ids(shard_input: exchange.ShardInput) -> np.ndarray:
        known_hashes = shard_input.held["word"].to_numpy().view(np.uint64)
        _, codes = factorize(np.concatenate([known_hashes, shard_input.entries]))
        return np.append(shard_input.held["id"].to_numpy(), unknown_id)[
            np.minimum(codes[len(known_hashes) :], len(known_hashes))
        ]

    def encode_chunk(chunk: Chunk, responses: np.ndarray) -> Iterator[Columns]:
        words = HashedWords.from_lists(chunk.rows["words"])
        ids = np.empty(len(words.distinct), np.min_scalar_type(unknown_id))
        ids[np.argsort(words.distinct)] = responses[:, 0]
        tokens = np.insert(ids[words.codes], words.offsets[1:], END_TOKEN_ID)
        token_lists = pa.LargeListArray.from_arrays(
            sizes_to_offsets(words.sizes + 1), tokens
        )
        yield [chunk.number], [
            serialize_batch(
                chunk.rows.drop_columns("words").append_column("ids", token_lists)
            )
        ]

    responses = exchange.respond_to_requests(
        exchange.scatter_to_shards(corpus, _WORD_HASH_CODEC, get_distinct_words),
        _WORD_ID_CODEC,
        look_up_ids,
        sharded_vocabulary,
    )
    chunks = exchange.map_chunks_with_responses(
        corpus, [responses], encode_chunk, "chunk long, rows binary"
    )
    return Corpus(save(chunks, "token-chunks", LARGE_ROW_PARQUET_OPTIONS), n_shards)
