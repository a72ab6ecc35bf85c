"""Tokenize documents and split them into pieces that fit in a sequence."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitemerge.llm.common.arrays import (
    from_byte_buffers,
    to_byte_buffers,
    sizes_to_offsets,
    ranges,
)
from sitemerge.llm.common.chunks import CHUNK_BYTES, slice_batches_by_text_size
from sitemerge.llm.common.tasks import Columns, map_batches

ID_BYTES = 4

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_MAX_CACHE_BYTES = 16 << 20
_ID_LIST_TYPE = pa.large_list(pa.uint32())

_PUNCTUATION = "!,.:;?"
# Matches segments that a byte-level pre-tokenizer never splits: a word of Latin letters, or a run of punctuation.
_SINGLE_PRE_TOKEN_PATTERN = f"^( ?[A-Za-zÀ-ÖØ-öø-ɏ]+|[{_PUNCTUATION}]+)$"

# A byte-level vocabulary maps printable bytes to themselves, and all other bytes to characters starting at U+0100.
_IS_PRINTABLE = np.array(
    [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
)
_BYTE_ALPHABET = np.where(
    _IS_PRINTABLE, np.arange(256), 0xFF + np.cumsum(~_IS_PRINTABLE)
).astype("<u2")


def tokenize_and_split_documents(
    documents: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split every ``max_length`` tokens. ``ids`` is little-endian uint32."""
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = None
        for batch in slice_batches_by_text_size(batches, CHUNK_BYTES):
            encoder = encoder or Encoder(tokenizer_json.value)
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // max_length)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            starts = ranges(np.zeros_like(piece_counts), piece_counts) * max_length
            lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
            packed_ids = from_byte_buffers(
                ids.view(np.uint8), sizes_to_offsets(lengths) * ID_BYTES
            )
            yield batch["doc_id"].take(doc_indices), starts, lengths, doc_lengths[
                doc_indices
            ], packed_ids

    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return map_batches(texts, tokenize_batches, _PIECE_SCHEMA)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Byte-level BPE never merges across word boundaries, so texts are split there and only segments missing
    from the task's cache are tokenized. Plain words skip pre-tokenization and go directly to the BPE model.
    Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._segments = pa.array([], pa.large_binary())
        self._ids = pa.array([], _ID_LIST_TYPE)
        config = json.loads(tokenizer_json)
        self._token_bytes = None
        if _is_plain_byte_level(config):
            vocabulary = config["model"]["vocab"]
            self._token_bytes = np.bincount(
                list(vocabulary.values()), list(map(len, vocabulary))
            ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        if self._token_bytes is None:
            id_lists = self._tokenize(texts)
            return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()
        data, offsets = to_byte_buffers(texts)
        boundaries = _segment_offsets(data, offsets)
        segments = from_byte_buffers(data, boundaries).dictionary_encode()
        id_lists = self._ids_of(segments.dictionary).take(segments.indices)
        return (
            id_lists.flatten().to_numpy(),
            id_lists.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        if self._segments.nbytes > _MAX_CACHE_BYTES:
            # Frequent segments tend to be cached early, so evict the newer half.
            self._segments, self._ids = (
                cached[: len(cached) // 2] for cached in (self._segments, self._ids)
            )
        num_cached = len(self._segments)
        merged = pa.concat_arrays([self._segments, segments]).dictionary_encode()
        uncached = merged.dictionary[num_cached:].cast(pa.large_string())
        is_pre_token = pc.match_substring_regex(
            uncached, _SINGLE_PRE_TOKEN_PATTERN
        ).to_numpy(zero_copy_only=False)
        new_ids = pa.concat_arrays(
            [
                self._merge(uncached.filter(is_pre_token)),
                self._tokenize(uncached.filter(~is_pre_token)),
            ]
        )
        ordered_ids = new_ids.take(
            np.where(
                is_pre_token,
                np.cumsum(is_pre_token),
                is_pre_token.sum() + np.cumsum(~is_pre_token),
            )
            - 1
        )
        self._segments, self._ids = merged.dictionary, pa.concat_arrays(
            [self._ids, ordered_ids]
        )
        return self._ids.take(merged.indices[num_cached:])

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array(encoded, _ID_LIST_TYPE)

    def _merge(self, words: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(words)
        byte_level_words = (
            np.insert(_BYTE_ALPHABET[data], offsets[:-1], ord(" "))
            .tobytes()
            .decode("utf-16-le")
            .split(" ")[1:]
        )
        apply_bpe = self._tokenizer.model.tokenize
        ids = np.array(
            [token.id for word in byte_level_words for token in apply_bpe(word)],
            np.uint32,
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets), ids
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            model.get("type"),
        )
        == ("ByteLevel", False, "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(chr(code_point) in model["vocab"] for code_point in _BYTE_ALPHABET)
        and not any(
            token["rstrip"]
            or re.search(
                f"[ {_PUNCTUATION}]|{_SINGLE_PRE_TOKEN_PATTERN}", token["content"]
            )
            for token in config["added_tokens"]
        )
    )


def _segment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into segments.

    Splits occur at text boundaries, before punctuation that follows an ASCII letter, and before a space
    that follows a character known not to be whitespace (visible ASCII, or U+00C0 to U+07FF).
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_punctuation = np.logical_or.reduce(
        [data == byte for byte in _PUNCTUATION.encode()]
    )
    is_boundary[1:-1] = ((data[1:] == 0x20) & is_visible[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
