"""Group a chunk's seed hits into collinear chains, each between one of its texts and one earlier document."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np

from sitemerge.llm.common.arrays import run_offsets, mark_run_starts
from sitemerge.llm.common.tasks import Columns
from sitemerge.llm.passages.alignment import Match, PassageRules
from sitemerge.llm.passages.seeds import SeedHits

CHAIN_SCHEMA = "chunk long, rank int, source_chunk long, source_id long, matches array<int>, source_words long"


def chain_hits(chunk: int, hits: SeedHits, rules: PassageRules) -> Iterator[Columns]:
    """Build one row per chain, with ``matches`` as flattened triples and the number of ``source_words`` needed to align it.

    Chains are ranked by matched word count. Those covered by exact repeats in higher-ranked chains are dropped as redundant.
    """
    chains = sorted(
        (-sum(match.length for match in chain), source_id, source_chunk, chain)
        for source_chunk, source_id, matches in _group_matches_by_pair(hits, rules)
        for chain in extract_chains(matches, rules.gap_cost)
        if sum(match.length - rules.seed_words + 1 for match in chain)
        >= rules.chain_seeds
    )
    in_exact_repeat = np.zeros((hits.start + hits.length).max(initial=0), bool)
    rows = []
    for _, source_id, source_chunk, chain in chains:
        first, last = chain[0], chain[-1]
        if not in_exact_repeat[first.start : last.start + last.length].all():
            for start, _, length in chain:
                if length >= rules.min_words:
                    in_exact_repeat[start : start + length] = True
            num_source_words = (
                last.source + last.length - first.source + 2 * rules.min_words
            )
            rows.append(
                (
                    chunk,
                    len(rows),
                    source_chunk,
                    source_id,
                    [n for match in chain for n in match],
                    num_source_words,
                )
            )
    yield zip(*rows)


def _group_matches_by_pair(
    hits: SeedHits, rules: PassageRules
) -> Iterator[tuple[int, int, list[Match]]]:
    """Merge overlapping hits on the same diagonal, and yield the matches of each document pair with enough seeds."""
    diagonals = hits.start - hits.source
    order = np.lexsort(
        (hits.start, diagonals, hits.source_id, hits.source_chunk, hits.text_start)
    )
    *pair_keys, starts, sources, lengths = (column[order] for column in hits)
    is_match_start = mark_run_starts(*pair_keys, diagonals[order])
    # Offset each diagonal above the previous one so a single running maximum works for all of them.
    diagonal_offsets = np.cumsum(is_match_start) << 32
    max_ends = (
        np.maximum.accumulate(starts + lengths + diagonal_offsets) - diagonal_offsets
    )
    is_match_start[1:] |= starts[1:] > max_ends[:-1]
    match_offsets = run_offsets(is_match_start)
    first_idx = match_offsets[:-1]
    matches = np.column_stack(
        [
            starts[first_idx],
            sources[first_idx],
            max_ends[match_offsets[1:] - 1] - starts[first_idx],
        ]
    )
    _, source_chunks, source_ids = pair_keys = [
        column[first_idx] for column in pair_keys
    ]
    pair_offsets = run_offsets(mark_run_starts(*pair_keys))
    has_enough_seeds = (
        np.add.reduceat(matches[:, 2] - rules.seed_words + 1, pair_offsets[:-1])
        >= rules.chain_seeds
    )
    for start, end in zip(
        pair_offsets[:-1][has_enough_seeds].tolist(),
        pair_offsets[1:][has_enough_seeds].tolist(),
    ):
        yield int(source_chunks[start]), int(source_ids[start]), list(
            map(Match._make, matches[start:end].tolist())
        )


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over (score, match index) entries."""

    def __init__(self, size: int) -> None:
        self._best = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        while index < len(self._best):
            self._best[index] = max(self._best[index], entry)
            index += index & -index

    def best_up_to(self, index: int) -> tuple[float, int]:
        best = self._best[0]
        while index:
            best = max(best, self._best[index])
            index -= index & -index
        return best


def compute_chain_scores(
    matches: Sequence[Match], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and the index of the match's predecessor (or -1).

    The gap cost is linear, so it decomposes into one term per match. A sweep line over the document
    inserts each match it has passed into a Fenwick tree, keyed by its end position in the source.
    The best predecessor is then a prefix maximum (Abouelhoda and Ohlebusch, 2005).
    """
    coordinates = sorted(
        {
            coord
            for match in matches
            for coord in (match.source, match.source + match.length)
        }
    )
    rank_by_coord = {coord: rank for rank, coord in enumerate(coordinates, 1)}
    end_events = [
        (match.start + match.length, False, index)
        for index, match in enumerate(matches)
    ]
    start_events = [(match.start, True, index) for index, match in enumerate(matches)]
    tree = _MaxFenwickTree(len(rank_by_coord))
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    for position, is_start, index in sorted(end_events + start_events):
        _, source, length = matches[index]
        if is_start:
            best_score, predecessor = tree.best_up_to(rank_by_coord[source])
            gain = best_score - gap_cost * (position + source)
            scores[index], predecessors[index] = (
                (length + gain, predecessor) if gain > 0 else (length, -1)
            )
        else:
            tree.offer(
                rank_by_coord[source + length],
                (scores[index] + gap_cost * (position + source + length), index),
            )
    return scores, predecessors


def extract_chains(matches: Sequence[Match], gap_cost: float) -> Iterator[list[Match]]:
    """Split the matches into disjoint chains, highest score first. Positions in a chain increase in both documents."""
    if len(matches) == 1:
        yield list(matches)
        return
    scores, predecessors = compute_chain_scores(matches, gap_cost)
    unassigned = set(range(len(matches)))
    for index in sorted(unassigned, key=scores.__getitem__, reverse=True):
        chain: list[Match] = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]
