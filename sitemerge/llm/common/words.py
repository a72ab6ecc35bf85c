"""Word tokenization on ASCII whitespace. A null text has no words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sitemerge.llm.common.arrays import hash_rows, sizes_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split a text column into words without normalizing them."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class HashedWords:
    """Dictionary-encoded words for a batch of texts. Words are ASCII-lowercased and identified by a 64-bit hash."""

    distinct: np.ndarray
    """The hash of each distinct word."""
    codes: np.ndarray
    """The index into ``distinct`` of each word, concatenated across all texts."""
    offsets: np.ndarray
    """The start offset of each text in ``codes``, followed by the end offset of the last text."""

    @classmethod
    def split(cls, texts: pa.Array) -> HashedWords:
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        distinct = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return cls(
            distinct,
            encoded.indices.to_numpy(),
            sizes_to_offsets(word_lists.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> HashedWords:
        """Build an instance from the output of ``as_lists``, or a subset of its rows."""
        words = word_lists.flatten()
        return cls(
            words.dictionary.to_numpy(),
            words.indices.to_numpy(),
            sizes_to_offsets(word_lists.value_lengths().to_numpy()),
        )

    def as_lists(self) -> pa.Array:
        """Return one list of hashed words per text, for storage in place of the raw texts."""
        return pa.LargeListArray.from_arrays(
            self.offsets, pa.DictionaryArray.from_arrays(self.codes, self.distinct)
        )

    @property
    def hashes(self) -> np.ndarray:
        return self.distinct[self.codes]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive values."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    return hash_rows(
        hashes[shift : shift + num_windows] for shift in range(window_size)
    )


def find_word_spans(text: bytes) -> np.ndarray:
    """Return the ``[start, end)`` byte offsets of the words in a UTF-8 text, one row per word."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    return np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2)
