"""Train an n-gram language model on a full corpus, without pruning, and score documents with it.

A model is stored as a folder containing ``vocabulary`` (Parquet), a folder of tries and a trie index
(Parquet) per order, and ``model.json``, which is written last. No process loads more than one shard at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemerge.llm.common import exchange
from sitemerge.llm.common.arrays import hash_rows
from sitemerge.llm.common.chunks import CHUNK_BYTES, Chunk, Corpus, store_corpus
from sitemerge.llm.common.tasks import Columns, freeing_shuffles, save
from sitemerge.llm.language_model.ngrams import (
    TRIE_SCHEMA,
    ChunkNgrams,
    Sharding,
    query_tries,
    build_tries,
)
from sitemerge.llm.language_model.trie import DEQUANTISATION_TABLE
from sitemerge.llm.language_model.vocabulary import (
    END_TOKEN_ID,
    Unigrams,
    count_words,
    encode_corpus,
)
from sitemerge.runtime.files import create_text_file, qualify_path, read_text
from sitemerge.runtime.scratch import release_materialized, scratch_scope

# Every task holds the frequent contexts in memory. With N tokens, fewer than K contexts can occur
# more than N / K times, so that threshold enforces this cap.
MAX_FREQUENT_CONTEXTS = 1 << 20

_BYTES_PER_CONTEXT_SHARE = 32
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class _ModelLayout:
    order: int
    texts: int
    shards: int
    least_limit: int


class LanguageModel:
    """An n-gram model stored in a folder that all executors can read."""

    def __init__(self, spark: SparkSession, folder: str, layout: _ModelLayout) -> None:
        self._spark = spark
        self.folder = qualify_path(spark, folder)
        self._shape = layout

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        return cls(
            spark,
            folder,
            _ModelLayout(**json.loads(read_text(spark, f"{folder}/model.json"))),
        )

    @property
    def orders(self) -> range:
        """The n-gram orders that are stored as tries."""
        return range(2, self._shape.order + 1)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return self._spark.read.schema("word long, count long, id long").parquet(
            f"{self.folder}/vocabulary"
        )

    @cached_property
    def unigrams(self) -> Unigrams:
        return Unigrams.of(self.vocabulary, self._shape.texts)

    def trie_folder(self, order: int) -> str:
        return f"{self.folder}/tries-{order}"

    def tries(self, order: int) -> DataFrame:
        """Return one row per trie of the given order, with its ``file`` and its size in ``ngrams`` and ``bytes``."""
        return self._spark.read.schema(TRIE_SCHEMA).parquet(
            f"{self.trie_folder(order)}-list"
        )

    def sharding(self, order: int) -> Sharding:
        """Derive the sharding scheme for an order from the counts of the next lower order."""
        unigrams = self.unigrams
        threshold = max(
            self._shape.least_limit, unigrams.tokens // MAX_FREQUENT_CONTEXTS + 1
        )
        if order == 2:
            ids = np.arange(
                END_TOKEN_ID + 1,
                unigrams.first_ids[1:][unigrams.counts[1:] <= threshold][0],
            )
            contexts = hash_rows([ids.astype(np.uint64)])
            counts = unigrams.count(ids)
        else:
            frequent = self.tries(order - 1).select(F.inline("frequent")).toArrow()
            contexts = frequent["context"].to_numpy().view(np.uint64)
            counts = frequent["count"].to_numpy()
        start_context = hash_rows(np.full((order - 1, 1), END_TOKEN_ID, np.uint64))
        contexts = np.append(contexts, start_context)
        counts = np.append(counts, self._shape.texts)
        return Sharding(order, self._shape.shards, threshold, contexts, counts)


def train_model(
    documents: DataFrame, folder: str, order: int = 3, *, chunk_bytes: int = CHUNK_BYTES
) -> LanguageModel:
    """Train a model on every row of ``documents`` (``doc_id``, ``text``) and write it to a new ``folder``.

    Each text is tokenised into words, with A-Z lowercased, followed by one end token. Null text is
    treated as empty, duplicate rows are counted each time, and other columns are ignored. A model
    trained on empty input assigns probability 1 to every token.
    """
    with scratch_scope(documents.sparkSession, "training"):
        return _train(
            _prepare_texts(documents, F.lit(True)), folder, order, chunk_bytes
        )[0]


def score_documents(
    documents: DataFrame, model: LanguageModel, *, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Score each row of ``documents``, regardless of its id, tokenising as in ``train_model``.

    The output columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (unigram log10 probability), ``score`` (log10 probability
    under the full model) and the per-token ``perplexity`` derived from ``score``.
    """
    corpus = store_corpus(
        _prepare_texts(documents, F.lit(False)), chunk_bytes, as_words=True
    )
    return _score(_encode_with_vocabulary(corpus, model), model).drop("held_out")


def train_and_score(
    documents: DataFrame,
    is_training: Column,
    folder: str,
    order: int = 3,
    *,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score all rows.

    Takes fewer passes than calling ``train_model`` and then ``score_documents``. The result has an
    extra ``held_out`` column, which is true for rows not used in training.
    """
    model, corpus = _train(
        _prepare_texts(documents, is_training), folder, order, chunk_bytes
    )
    return _score(corpus, model)


def _prepare_texts(documents: DataFrame, is_training: Column) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long"),
        "text",
        F.coalesce(is_training, F.lit(False)).alias("training"),
    )


def _encode_with_vocabulary(corpus: Corpus, model: LanguageModel) -> Corpus:
    encoded = encode_corpus(corpus, model.vocabulary, model.unigrams.unknown)
    release_materialized(corpus.chunks)
    return encoded


def _train(
    texts: DataFrame, folder: str, order: int, chunk_bytes: int
) -> tuple[LanguageModel, Corpus]:
    if order < 2:
        raise ValueError("the order must be at least 2")
    spark = texts.sparkSession
    corpus = store_corpus(texts, chunk_bytes, as_words=True)
    layout = _ModelLayout(
        order,
        texts.filter("training").count(),
        corpus.shards,
        chunk_bytes // _BYTES_PER_CONTEXT_SHARE,
    )
    model = LanguageModel(spark, folder, layout)
    with freeing_shuffles(spark):
        with scratch_scope(spark, "vocabulary"):
            count_words(corpus).write.parquet(f"{folder}/vocabulary")
        corpus = _encode_with_vocabulary(corpus, model)
        for ngram_order in model.orders:
            trie_folder = model.trie_folder(ngram_order)
            build_tries(corpus, model.sharding(ngram_order), trie_folder).write.parquet(
                f"{trie_folder}-list"
            )
    create_text_file(spark, f"{folder}/model.json", json.dumps(asdict(layout)))
    return model, corpus


def _score(corpus: Corpus, model: LanguageModel) -> DataFrame:
    unigrams = model.unigrams
    shardings = [model.sharding(order) for order in model.orders]

    def score_chunk(chunk: Chunk, *responses: np.ndarray) -> Iterator[Columns]:
        token_ids = chunk.rows["ids"]
        offsets = token_ids.offsets.to_numpy()
        counts = unigrams.count(token_ids.flatten().to_numpy())
        probability = unigram_probability = unigrams.probability(counts)
        for sharding, response in zip(shardings, responses):
            codes = ChunkNgrams(token_ids, sharding).by_position(response)
            probability = (
                DEQUANTISATION_TABLE[codes["probability"]]
                + DEQUANTISATION_TABLE[codes["weight"]] * probability
            )
        per_token = (
            (counts > 0).astype(np.int64),
            np.log10(unigram_probability),
            np.log10(np.minimum(probability, 1)),
        )
        n_known, base_score, score = (
            np.add.reduceat(values, offsets[:-1]) for values in per_token
        )
        held_out = ~chunk.rows["training"].to_numpy(zero_copy_only=False)
        train_tokens = np.full(len(token_ids), unigrams.tokens)
        yield chunk.rows["doc_id"], held_out, np.diff(
            offsets
        ), n_known, train_tokens, base_score, score

    # Requests are several times larger than responses, so free each order's requests before querying the next.
    responses = []
    for sharding in reversed(shardings):
        response = query_tries(
            corpus,
            sharding,
            model.trie_folder(sharding.order),
            model.tries(sharding.order),
        )
        responses.insert(
            0,
            exchange.ShardMessages(
                save(response.rows, "ngram-codes", {"compression": "zstd"}),
                response.codec,
            ),
        )
    scored = save(
        exchange.map_chunks_with_responses(
            corpus, responses, score_chunk, _SCORE_SCHEMA
        ),
        "scores",
    )
    release_materialized(corpus.chunks, *(messages.rows for messages in responses))
    return scored.withColumn("perplexity", F.expr("power(10, -score / n_tokens)"))
