"""Find and remove passages that are exact or near duplicates of text in an earlier document.

Shared seeds (``sharing``) are joined by key (``seeds``) and chained in the later document's chunk
(``chains``). Each chain is then shuffled to its source chunk to fetch the words it spans, and back to
its own chunk for alignment (``alignment``). Every step is linear in the corpus size.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.llm.common.chunks import (
    CHUNK_BYTES,
    Corpus,
    store_corpus,
    deserialize_chunks,
)
from sitemerge.llm.common.tasks import Columns, map_cogroups, save
from sitemerge.llm.common.words import WORD_PATTERN, HashedWords, find_word_spans
from sitemerge.llm.passages.alignment import Match, PassageRules, align_chain
from sitemerge.llm.passages.chains import CHAIN_SCHEMA, chain_hits
from sitemerge.llm.passages.seeds import join_seeds
from sitemerge.llm.passages.sharing import find_shared_seeds
from sitemerge.operators.lookup import lookup_join
from sitemerge.runtime.scratch import release_materialized

# Used to size tasks so the source words each one fetches take as much space as a chunk.
_BYTES_PER_SOURCE_WORD = 4

_CHAINS_WITH_SOURCE_SCHEMA = "chunk long, rank int, source_id long, matches array<int>, words_from long, words binary"
_PASSAGES_SCHEMA = (
    "doc_id long, text_hash long, start_word long, end_word long, start_byte long, end_byte long, "
    "source_id long, identity double"
)
_PASSAGE_FIELDS = (
    "start_word",
    "end_word",
    "start_byte",
    "end_byte",
    "source_id",
    "identity",
)


def find_passages(
    documents: DataFrame,
    rules: PassageRules = PassageRules(),
    *,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return one row per passage of a document (``doc_id``, ``text``) that also occurs in a document with a smaller id.

    A passage is at least ``rules.min_words`` words that align with an earlier document at ``min_identity``, beginning
    and ending with matching words. Overlapping passages are merged. Whitespace and ASCII case are ignored.

    Exact repeats of at least ``min_words`` are always fully covered. Near duplicates are searched for from every
    shared seed, wherever their edits fall. However, a source that shares only *common* seeds is found only if it
    contains their first occurrence, alone or paired (see ``seeds``). A fragment shorter than ``min_words`` next
    to a passage may be missed, even if it continues that passage in another source.

    The output columns are ``doc_id``; ``text_hash``, which distinguishes texts with the same id; the half-open
    ranges ``start_word``, ``end_word`` and ``start_byte``, ``end_byte`` (of the UTF-8 text); and the
    ``source_id`` and ``identity`` of the passage's longest alignment.

    First occurrences are not reported, nor are repeats within a document or among rows with the same id.
    Rows with a null id or text are skipped, duplicate rows count once, and other columns are ignored.
    Texts may have any length. Empty input produces an empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").dropna()
    corpus = store_corpus(
        texts.withColumn("text_hash", F.xxhash64("text")), chunk_bytes
    )
    seeds = find_shared_seeds(corpus, rules)
    chains = save(
        join_seeds(seeds, rules, partial(chain_hits, rules=rules), CHAIN_SCHEMA),
        "chains",
    )
    release_materialized(seeds.chunks)

    def find_chunk_passages(
        chunk_chains: pa.Table, chunk_table: pa.Table
    ) -> Iterator[Columns]:
        (chunk,) = deserialize_chunks(chunk_table)
        yield zip(*_build_passage_rows(chunk.rows, chunk_chains, rules))

    chains_with_source = _attach_source_words(
        chains, corpus, rules, words_per_task=chunk_bytes / _BYTES_PER_SOURCE_WORD
    )
    raw_passages = map_cogroups(
        chains_with_source,
        corpus.chunks.select("chunk", "rows"),
        ["chunk"],
        find_chunk_passages,
        _PASSAGES_SCHEMA,
    )
    passages = save(raw_passages.distinct(), "passages")
    release_materialized(corpus.chunks, chains)
    return passages


def cut_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each original row as ``document``, with its sorted ``passages`` and the ``text`` left after removing them.

    Only the bytes from a passage's first word through its last are removed. Null texts stay null.
    """
    sorted_passages = F.sort_array(F.collect_list(F.struct(*_PASSAGE_FIELDS)))
    passages_by_text = passages.groupBy("doc_id", "text_hash").agg(
        sorted_passages.alias("passages")
    )
    keyed_documents = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.struct("*").alias("document"),
    )
    retained_segments_sql = """zip_with(
        array_prepend(passages.end_byte, 0L),
        array_append(passages.start_byte, bigint(octet_length(document.text))),
        (begin, until) -> string(substring(binary(document.text), int(begin) + 1, int(until - begin))))"""
    return lookup_join(
        keyed_documents, passages_by_text, ["doc_id", "text_hash"]
    ).selectExpr(
        "document",
        "coalesce(passages, array()) AS passages",
        f"if(passages IS NULL, document.text, array_join({retained_segments_sql}, '')) AS text",
    )


def remove_repeated_passages(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove the passages reported by ``find_passages`` from each document's text, preserving all columns.

    Documents that lose all their words are dropped. All other rows are kept, including blank and duplicate ones.
    """
    trimmed_documents = cut_passages(documents, find_passages(documents, rules))
    retained_documents = trimmed_documents.filter(
        (F.size("passages") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return retained_documents.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    ).select("document.*")


def _attach_source_words(
    chains: DataFrame, corpus: Corpus, rules: PassageRules, words_per_task: int
) -> DataFrame:
    """Attach the source ``words`` in and around each chain. Heavily referenced chunks are salted to avoid skew."""
    salt_counts = chains.groupBy("source_chunk").agg(
        F.ceil(F.sum("source_words") / words_per_task).alias("lanes")
    )
    salted_chains = lookup_join(chains, salt_counts, ["source_chunk"], "inner")
    salted_chains = salted_chains.withColumn(
        "lane", F.expr("pmod(xxhash64(chunk, matches), lanes)")
    )
    replicated_chunks = lookup_join(
        corpus.chunks, salt_counts, {"chunk": "source_chunk"}, "inner"
    ).selectExpr(
        "chunk AS source_chunk",
        "explode(sequence(0L, lanes - 1)) AS lane",
        "chunk",
        "rows",
    )

    def fetch_source_words(
        requests: pa.Table, chunk_table: pa.Table
    ) -> Iterator[Columns]:
        (chunk,) = deserialize_chunks(chunk_table)
        words = HashedWords.split(chunk.rows["text"])
        hashes = _get_32bit_word_hashes(words)
        matches = requests["matches"].combine_chunks()
        source_starts = matches.values.to_numpy()[
            matches.offsets.to_numpy()[:-1] + 1
        ].astype(np.int64)
        source_ends = (
            source_starts + requests["source_words"].to_numpy() - 2 * rules.min_words
        )
        context_starts = np.maximum(
            source_starts - rules.min_words,
            words.offsets[words.offsets.searchsorted(source_starts, "right") - 1],
        )
        context_ends = np.minimum(
            source_ends + rules.min_words,
            words.offsets[words.offsets.searchsorted(source_ends)],
        )
        source_words = [
            hashes[start:end].tobytes()
            for start, end in zip(context_starts, context_ends)
        ]
        yield *(
            requests[name].to_numpy() for name in ("chunk", "rank", "source_id")
        ), matches, context_starts, source_words

    return map_cogroups(
        salted_chains,
        replicated_chunks,
        ["source_chunk", "lane"],
        fetch_source_words,
        _CHAINS_WITH_SOURCE_SCHEMA,
    )


def _get_32bit_word_hashes(words: HashedWords) -> np.ndarray:
    return words.distinct.astype(np.uint32)[words.codes]


def _build_passage_rows(
    rows: pa.RecordBatch, chains: pa.Table, rules: PassageRules
) -> Iterator[tuple]:
    words = HashedWords.split(rows["text"])
    passages = _merge_overlapping_alignments(
        _align_chains(words, chains.sort_by("rank"), rules)
    )
    for row, row_passages in groupby(
        passages, lambda passage: words.offsets.searchsorted(passage[0], "right") - 1
    ):
        key = rows["doc_id"][row].as_py(), rows["text_hash"][row].as_py()
        word_spans = find_word_spans(rows["text"][row].as_buffer())
        for start, end, source_id, identity in row_passages:
            start = start - words.offsets[row]
            end = end - words.offsets[row]
            yield *key, start, end, word_spans[start, 0], word_spans[
                end - 1, 1
            ], source_id, identity


def _align_chains(
    words: HashedWords, chains: pa.Table, rules: PassageRules
) -> Iterator[tuple[int, int, int, int]]:
    """Yield chunk-relative alignments as (start, end, edits, source id), skipping chains that are already covered."""
    hashes = _get_32bit_word_hashes(words)
    offsets = words.offsets.tolist()
    covered = np.zeros(len(words.codes), bool)
    columns = (
        chains[name].to_numpy()
        for name in ("source_id", "matches", "words_from", "words")
    )
    for source_id, flat_matches, source_offset, source_words in zip(*columns):
        matches, source_offset = flat_matches.reshape(-1, 3).tolist(), int(
            source_offset
        )
        chain_start = matches[0][0]
        chain_end = matches[-1][0] + matches[-1][2]
        if covered[chain_start:chain_end].all():
            continue
        row = bisect_right(offsets, chain_start) - 1
        context_start, context_end = max(
            chain_start - rules.min_words, offsets[row]
        ), min(chain_end + rules.min_words, offsets[row + 1])
        chain = [
            Match(start - context_start, source - source_offset, length)
            for start, source, length in matches
        ]
        for alignment in align_chain(
            chain,
            hashes[context_start:context_end].tolist(),
            np.frombuffer(source_words, np.uint32).tolist(),
            rules,
        ):
            covered[alignment.start + context_start : alignment.end + context_start] = (
                True
            )
            yield alignment.start + context_start, alignment.end + context_start, alignment.edits, int(
                source_id
            )


def _merge_overlapping_alignments(
    alignments: Iterable[tuple[int, int, int, int]],
) -> Iterator[tuple[int, int, int, float]]:
    """Merge overlapping alignments into spans. Yield each span's start and end, and its longest alignment's source and identity."""
    spans: list[list] = []
    for start, end, edits, source_id in sorted(alignments):
        rank_key = (start - end, edits, source_id)
        if spans and start < spans[-1][1]:
            spans[-1][1:] = max(spans[-1][1], end), min(spans[-1][2], rank_key)
        else:
            spans.append([start, end, rank_key])
    for start, end, (negative_length, edits, source_id) in spans:
        yield start, end, source_id, 1 + edits / negative_length
