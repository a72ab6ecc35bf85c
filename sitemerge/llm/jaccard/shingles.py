"""Build each document's shingle set and select its rarest shingles for prefix filtering.

Given a global ordering of shingles, the prefix of a set of size n is its first n - ceil(t n) + 1
shingles. If two sets have a similarity of at least t, their prefixes intersect (Chaudhuri, Ganti
and Kaushik, 2006). This holds for any ordering. Ordering by ascending document frequency keeps
boilerplate out of the prefixes, and most prefixes then contain only shingles unique to their document.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from sitemerge.llm.common import exchange
from sitemerge.llm.common.arrays import (
    factorize,
    sizes_to_offsets,
    ranges,
    run_offsets,
    mark_run_starts,
)
from sitemerge.llm.common.chunks import Chunk, Corpus
from sitemerge.llm.common.tasks import Columns
from sitemerge.llm.common.words import HashedWords, hash_windows

# Shingles are keyed by 32 bits within a shard. A hash collision only overestimates their frequencies.
_SHINGLE_FREQUENCY_CODEC = exchange.Records(
    np.dtype([("shingle", "<u4"), ("commonness", "u1")])
)
_FREQUENCY_BUCKET_CODEC = exchange.Records(np.dtype("u1"))
_BUCKETS_PER_DOUBLING = 6

_PROFILE_SCHEMA = "doc_id long, text_hash long, n_shingles long, fingerprint binary, prefix array<long>, shingles binary"


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the per-text offsets."""
    words = HashedWords.split(texts)
    # Pad short texts to the shingle length so that each forms a single shingle.
    padded_offsets = sizes_to_offsets(np.maximum(words.sizes, shingle_words))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1], words.sizes)] = words.hashes
    counts = np.maximum(words.sizes - shingle_words + 1, words.sizes > 0)
    shingles = hash_windows(padded, shingle_words)[ranges(padded_offsets[:-1], counts)]
    offsets = sizes_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first = mark_run_starts(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], sizes_to_offsets(is_first)[offsets]


def profile_documents(
    corpus: Corpus, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``text_hash`` and ``n_shingles``.

    If any of a document's prefix shingles occur in another document, ``prefix`` holds those shingles,
    ``shingles`` the packed set and ``fingerprint`` the set's hash. Otherwise these columns are null.
    """
    num_shards = corpus.shards

    def build_frequency_requests(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        shingles = np.sort(build_shingle_sets(chunk.rows["text"], shingle_words)[0])
        offsets = run_offsets(mark_run_starts(shingles))
        distinct = shingles[offsets[:-1]]
        entries = np.rec.fromarrays(
            [distinct.astype("<u4"), _bucket_doc_frequency(np.diff(offsets))],
            _SHINGLE_FREQUENCY_CODEC.dtype,
        )
        return exchange.shard_of(distinct, num_shards), entries

    def build_profiles(chunk: Chunk, responses: np.ndarray) -> Iterator[Columns]:
        shingles, offsets = build_shingle_sets(chunk.rows["text"], shingle_words)
        frequency_buckets = responses[np.unique(shingles, return_inverse=True)[1]]
        sizes = np.diff(offsets)
        prefix_sizes = (
            sizes + (-threshold.numerator * sizes) // threshold.denominator + 1
        )
        singleton_counts = np.diff(sizes_to_offsets(frequency_buckets == 0)[offsets])
        fingerprints, prefixes, sets = ([None] * len(sizes) for _ in range(3))
        for row in np.flatnonzero((singleton_counts < prefix_sizes) & (sizes > 0)):
            doc_slice = slice(offsets[row], offsets[row + 1])
            prefix_indices = np.argsort(frequency_buckets[doc_slice], kind="stable")[
                singleton_counts[row] : prefix_sizes[row]
            ]
            prefixes[row] = shingles[doc_slice][prefix_indices].view(np.int64)
            sets[row] = shingles[doc_slice].tobytes()
            fingerprints[row] = xxh3_128_digest(sets[row])
        yield chunk.rows["doc_id"], chunk.rows[
            "text_hash"
        ], sizes, fingerprints, prefixes, sets

    responses = exchange.respond_to_requests(
        exchange.scatter_to_shards(
            corpus, _SHINGLE_FREQUENCY_CODEC, build_frequency_requests
        ),
        _FREQUENCY_BUCKET_CODEC,
        _aggregate_frequency_buckets,
    )
    return exchange.map_chunks_with_responses(
        corpus, [responses], build_profiles, _PROFILE_SCHEMA
    )


def _bucket_doc_frequency(doc_counts: np.ndarray) -> np.ndarray:
    """Quantize document frequencies into one-byte, log-scale buckets. Only a frequency of 1 maps to bucket 0."""
    return np.minimum(
        np.rint(_BUCKETS_PER_DOUBLING * np.log2(doc_counts, dtype=np.float32)), 255
    ).astype(np.uint8)


def _aggregate_frequency_buckets(inbox: exchange.ShardInput) -> np.ndarray:
    _, shingle_codes = factorize(np.ascontiguousarray(inbox.entries["shingle"]))
    # Round to integers so the sum is order-independent and task retries are deterministic.
    doc_counts = np.rint(np.exp2(np.arange(256) / _BUCKETS_PER_DOUBLING))[
        inbox.entries["commonness"]
    ]
    return _bucket_doc_frequency(np.bincount(shingle_codes, doc_counts))[shingle_codes]
