"""Tiled all-pairs comparison of the words in each block.

Words are encoded as rows of two padded code point matrices, one forward and one reversed. Two distinct
words are neighbours (one edit apart) if and only if their common prefix and suffix lengths sum to at least
the longer word's length minus one. Tile pairs are batched into one vectorized operation to avoid Python
overhead per small block. Word pairs are never listed: each word tracks a neighbour count and its best neighbour.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitemerge.llm.common.arrays import (
    sizes_to_offsets,
    ranges,
    run_offsets,
    mark_run_starts,
)
from sitemerge.llm.common.tasks import Columns
from sitemerge.llm.spelling.blocks import BLOCK

NEIGHBOURHOOD_SCHEMA = "word string, n_near long, best string, best_n long"

_TILE_WORDS = 32
_MAX_CELLS_PER_BATCH = 1 << 22
# Outside the Unicode range, so it cannot match a real character.
_PADDING_CODE_POINT = 0x110000


def compare_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Emit a ``NEIGHBOURHOOD_SCHEMA`` row per word with neighbours in its block. Input must be sorted by block."""
    for batch in _rebatch_by_block(batches):
        for start, end in pairwise(
            run_offsets(mark_run_starts(batch["length"].to_numpy()))
        ):
            yield _compute_neighbourhoods(batch.slice(start, end - start))


def _rebatch_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_block_start = _get_block_offsets(combined)[-2]
        yield combined.slice(0, last_block_start)
        pending = [combined.slice(last_block_start)]
    yield from pending


def _get_block_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return run_offsets(mark_run_starts(*(batch[column].to_numpy() for column in BLOCK)))


def _compute_neighbourhoods(batch: pa.RecordBatch) -> Columns:
    """Find each word's neighbour count and best neighbour within complete blocks of the same ``length``.

    The best neighbour is the most frequent one, with ties broken by sort order.
    """
    length = batch["length"][0].as_py()
    words = batch["word"]
    starts = batch["start"].to_numpy()
    ends = batch["end"].to_numpy()
    forward, backward = build_code_point_matrices(words, length)
    sort_order = pc.sort_indices(
        batch, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(sort_order)
    sentinel_rank = len(batch)
    counts = np.zeros(len(batch), np.int64)
    best_ranks = np.full(len(batch), sentinel_rank)
    for left, right in _generate_tile_pairs(_get_block_offsets(batch), length):
        prefix, suffix = (
            common_prefix_lengths(matrix[left], matrix[right])
            for matrix in (forward, backward)
        )
        left_idx = left[:, :, None]
        right_idx = right[:, None, :]
        eligible = (
            (0 <= left_idx)
            & (left_idx < right_idx)
            & (starts[left_idx] <= prefix)
            & (prefix < ends[left_idx])
        )
        is_neighbour = eligible & (prefix + suffix >= length - 1)
        for rows, other_rows, axis in ((left, right_idx, 2), (right, left_idx, 1)):
            np.add.at(counts, rows, is_neighbour.sum(axis))
            np.minimum.at(
                best_ranks,
                rows,
                np.where(is_neighbour, ranks[other_rows], sentinel_rank).min(axis),
            )
    matched_rows = np.flatnonzero(counts)
    best_rows = sort_order[best_ranks[matched_rows]]
    return (
        words.take(matched_rows),
        counts[matched_rows],
        words.take(best_rows),
        batch["n"].take(best_rows),
    )


def build_code_point_matrices(
    words: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return forward and reversed code point matrices, with one row per word padded to ``width``."""
    lengths = pc.utf8_length(words).to_numpy()
    codes = np.append(
        np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.int32),
        np.int32(_PADDING_CODE_POINT),
    )
    offsets = sizes_to_offsets(lengths)[:, None]
    columns = np.arange(width)
    in_word = columns < lengths[:, None]
    return (
        codes[np.where(in_word, offsets[:-1] + columns, -1)],
        codes[np.where(in_word, offsets[1:] - 1 - columns, -1)],
    )


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the index of the first mismatch for every pair of left and right rows in a batch of tile pairs."""
    return (left[:, :, None, :] != right[:, None, :, :]).argmax(axis=3)


def _generate_tile_pairs(
    offsets: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of tile pairs covering each block's upper triangle. Tiles hold row indices, padded with -1."""
    block_sizes = np.diff(offsets)
    max_tile_size = min(_TILE_WORDS, max(math.isqrt(_MAX_CELLS_PER_BATCH // length), 1))
    tile_sizes = np.minimum(
        1 << np.ceil(np.log2(block_sizes)).astype(np.int64), max_tile_size
    )
    for tile_size in np.unique(tile_sizes).tolist():
        blocks = np.flatnonzero(tile_sizes == tile_size)
        tile_counts = -(-block_sizes[blocks] // tile_size)
        block_idx = np.repeat(blocks, tile_counts)
        tile_idx = ranges(np.zeros_like(blocks), tile_counts)
        rows = (offsets[block_idx] + tile_idx * tile_size)[:, None] + np.arange(
            tile_size
        )
        tiles = np.where(rows < offsets[block_idx + 1][:, None], rows, -1)
        batch_size = max(_MAX_CELLS_PER_BATCH // (tile_size * tile_size * length), 1)
        for diagonal in range(tile_counts.max()):
            right_indices = np.flatnonzero(tile_idx >= diagonal)
            for batch_indices in np.split(
                right_indices, range(batch_size, len(right_indices), batch_size)
            ):
                yield tiles[batch_indices - diagonal], tiles[batch_indices]
