"""Tests for word tokenization, the keyed exchange and prefix sums."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sitemerge.llm.common import exchange
from sitemerge.llm.common.arrays import factorize, sizes_to_offsets
from sitemerge.llm.common.chunks import store_corpus
from sitemerge.llm.common.ranking import with_exclusive_prefix_sum
from sitemerge.llm.common.words import HashedWords, find_word_spans
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, words
from tests.support import assert_rows_equal

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x85\u00a0aBcÄ\U0001f600", max_size=30),
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenization_matches_reference_regex(texts):
    hashed_words = HashedWords.split(pa.array(["cut off", *texts], pa.string())[1:])
    assert hashed_words.sizes.tolist() == [len(words(text)) for text in texts]
    assert hashed_words.hashes.tolist() == [
        xxh3_64_intdigest(word.encode()) for text in texts for word in words(text)
    ]
    for data in (text.encode() for text in texts if text):
        assert [
            data[start:end].decode() for start, end in find_word_spans(data)
        ] == words(data.decode(), lower=False)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 2**64 - 1), st.integers(0, 300)), max_size=5),
        max_size=5,
    )
)
def test_varint_codec_round_trips(batches):
    entries = np.array(
        [entry for batch in batches for entry in batch], np.uint64
    ).reshape(-1, 2)
    codec = exchange.VarintCodec(2)
    offsets = sizes_to_offsets(np.array([len(batch) for batch in batches], int))
    decoded, decoded_offsets = codec.decode(codec.encode(entries, offsets))
    assert (
        decoded.tolist() == entries.tolist()
        and decoded_offsets.tolist() == offsets.tolist()
    )


def test_responses_preserve_request_order(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *(" ".join(generate_words(rng, 40)) for _ in range(60))]
    corpus = store_corpus(
        documents(spark, enumerate(texts)).select("text"), chunk_bytes=1000
    )
    num_shards = corpus.shards
    codec = exchange.Records(np.dtype("<u8"))
    assert num_shards > 5

    def build_requests(chunk):
        hashes = np.sort(HashedWords.split(chunk.rows["text"]).hashes)
        return exchange.shard_of(hashes, num_shards), hashes

    def count_words(requests):
        _, word_ids = factorize(requests.entries)
        return np.bincount(word_ids)[word_ids]

    def pair_with_counts(chunk, responses):
        yield build_requests(chunk)[1].astype(str), responses

    responses = exchange.respond_to_requests(
        exchange.scatter_to_shards(corpus, codec, build_requests), codec, count_words
    )
    expected = Counter(
        str(xxh3_64_intdigest(word.encode())) for text in texts for word in words(text)
    )
    assert_rows_equal(
        exchange.map_chunks_with_responses(
            corpus, [responses], pair_with_counts, "word string, count long"
        ).distinct(),
        expected.items(),
    )


def test_prefix_sums_follow_draw_order_within_each_group(spark):
    df = spark.range(500).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 7) AS kind", "xxhash64(id DIV 4) AS draw"
    )
    actual = (
        with_exclusive_prefix_sum(df, "kind", F.col("id"), ["id"], 500)
        .orderBy("draw", "id")
        .collect()
    )
    for kind in range(-1, 7):
        group_rows = [row for row in actual if row.kind == kind]
        assert [row.before + row.id for row in group_rows] == list(
            accumulate(row.id for row in group_rows)
        )


@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(0, 2**32 - 1), st.integers(-(2**63), 2**63 - 1))
        ),
        max_size=4,
    )
)
@settings(deadline=None, database=None)
def test_compact_record_codec_round_trips_batches_from_multiple_senders(batches):
    codec = exchange.CompactRecordCodec(
        np.dtype([("position", "<u4"), ("doc_id", "<i8")])
    )
    encoded = [
        codec.encode(np.array(batch, codec.dtype), np.array([0, 0, len(batch)]))
        for batch in batches
    ]
    entries, offsets = codec.decode(
        pa.chunked_array(encoded, pa.large_binary()).combine_chunks()
    )
    assert entries.tolist() == sum(batches, []) and np.diff(
        offsets[::2]
    ).tolist() == list(map(len, batches))
