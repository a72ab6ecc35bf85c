"""Elias-Fano trie (Pibiri and Venturini, 2017) storing one shard of the n-grams of one order.

Each level stores the sorted distinct prefixes of one length as two monotone sequences. *Pointers*
give the offset of the first child of each node in the previous level. *Words* are encoded relative
to their context: each id is offset by the last value of the preceding sibling group, so a single
successor search finds a child. Probabilities are quantised to one byte each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from sitemerge.llm.common.arrays import (
    sizes_to_offsets,
    dense_rank_values,
    run_offsets,
    mark_run_starts,
)
from sitemerge.llm.language_model import elias_fano

# Code c represents the probability 10 ** -(_LOG10_RANGE * (c / 254) ** 2): fine steps near 1, coarse ones near 0.
_LOG10_RANGE = 14
CERTAIN, NEVER = 0, 255
DEQUANTISATION_TABLE = np.append(
    10.0 ** -(_LOG10_RANGE * (np.arange(NEVER) / (NEVER - 1)) ** 2), 0.0
)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    neg_log_probs = np.clip(-np.log10(probabilities, dtype=np.float32), 0, _LOG10_RANGE)
    return np.rint((NEVER - 1) * np.sqrt(neg_log_probs / _LOG10_RANGE)).astype(np.uint8)


class PrefixTree:
    """Prefix tree over rows of word ids, duplicates allowed. Each level lists (parent, word) in ascending order."""

    def __init__(self, ngrams: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        keys = np.zeros(len(ngrams), np.int64)
        bit_widths = []
        # Pack as many columns as fit alongside the row index into one key, so they are sorted together.
        available_bits = 64 - len(ngrams).bit_length()
        for column in ngrams.T.astype(np.int64, order="C"):
            bit_width = int(column.max()).bit_length()
            if bit_widths and int(keys.max()).bit_length() + bit_width > available_bits:
                distinct_keys, keys = dense_rank_values(keys)
                self.levels += self._unpacked(distinct_keys, bit_widths)
                bit_widths = []
            keys = (keys << bit_width) | column
            bit_widths = [*bit_widths, bit_width]
        distinct_keys, self.leaf_of_row = dense_rank_values(keys)
        self.levels += self._unpacked(distinct_keys, bit_widths)
        self.context_of_leaf = self.levels[-1][0]

    @staticmethod
    def _unpacked(
        keys: np.ndarray, bit_widths: list[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        parents = keys >> sum(bit_widths)
        for depth, bit_width in enumerate(bit_widths, 1):
            prefixes = keys >> sum(bit_widths[depth:])
            is_run_start = mark_run_starts(prefixes)
            yield parents.compress(is_run_start), prefixes.compress(is_run_start) & (
                (1 << bit_width) - 1
            )
            parents = np.cumsum(is_run_start) - 1


def encode_trie(
    tree: PrefixTree, context_weights: np.ndarray, leaf_probabilities: np.ndarray
) -> bytes:
    """Serialise a trie as section count, section sizes and sections: two per level, then weights and probabilities."""
    sections = []
    for parents, word_ids in tree.levels:
        pointers = run_offsets(mark_run_starts(parents))
        base_offsets = sizes_to_offsets(word_ids[pointers[1:] - 1] + 1)
        sections += [
            elias_fano.encode(pointers),
            elias_fano.encode(np.append(0, base_offsets.take(parents) + word_ids + 1)),
        ]
    sections += [
        quantise(context_weights).tobytes(),
        quantise(leaf_probabilities).tobytes(),
    ]
    return np.array([len(sections), *map(len, sections)], "<i8").tobytes() + b"".join(
        sections
    )


class Trie:
    """Reads an encoded trie in place, typically from a memory-mapped file."""

    def __init__(self, data: np.ndarray) -> None:
        n_sections = int(np.frombuffer(data, "<i8", 1)[0])
        sizes = np.frombuffer(data, "<i8", n_sections, 8)
        *sections, self._context_weights, self._probabilities = np.split(
            data[8 * (n_sections + 1) :], np.cumsum(sizes)[:-1]
        )
        sequences = [elias_fano.EliasFano(section) for section in sections]
        self._levels = list(zip(sequences[::2], sequences[1::2]))

    @staticmethod
    def nothing_seen(count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the codes for n-grams with an unseen context, which back off entirely to the next lower order."""
        return np.full(count, CERTAIN, np.uint8), np.full(count, NEVER, np.uint8)

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the quantised context weight and probability of each n-gram."""
        query_tree = PrefixTree(ngrams)
        nodes = np.zeros(1, np.int64)
        for level, (parents, word_ids) in zip(
            self._levels, query_tree.levels, strict=True
        ):
            contexts = nodes.take(parents)
            nodes = np.full(len(word_ids), -1)
            matched = np.flatnonzero(contexts >= 0)
            nodes[matched] = _find_children(
                level, contexts.take(matched), word_ids.take(matched)
            )
        weights = np.where(contexts >= 0, self._context_weights.take(contexts), CERTAIN)
        probabilities = np.where(nodes >= 0, self._probabilities.take(nodes), NEVER)
        return weights.take(query_tree.leaf_of_row), probabilities.take(
            query_tree.leaf_of_row
        )


def _find_children(
    level: Sequence[elias_fano.EliasFano], parents: np.ndarray, word_ids: np.ndarray
) -> np.ndarray:
    """Return the child index for each (parent, word) pair, or -1 if absent. Pairs must be in ascending order."""
    pointers, words = level
    sibling_offsets = run_offsets(mark_run_starts(parents))
    parents = parents.take(sibling_offsets[:-1])
    counts = np.diff(sibling_offsets)
    # The word sequence starts with a sentinel, so indexing at a node's first child gives the preceding value.
    targets = np.repeat(words.at(pointers.at(parents)), counts) + word_ids + 1
    upper_bounds = np.repeat(words.at(pointers.at(parents + 1)), counts)
    positions, is_match = words.successor(np.minimum(targets, upper_bounds))
    return np.where(is_match & (targets <= upper_bounds), positions - 1, -1)
