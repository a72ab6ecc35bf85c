"""Passage matching rules and word-level alignment of chains of exact matches."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product
from typing import NamedTuple

_MAX_SEED_LENGTH = 8


@dataclass(frozen=True)
class PassageRules:
    """Thresholds that define a repeated passage. All lengths are in words."""

    min_words: int = 50
    min_identity: float = 0.8
    """Minimum fraction of an alignment's words that require no edit."""
    gap_cost: float = 0.1
    """Chain score penalty per skipped word in either document. Each matched word scores 1."""
    common_above: int = 16
    """Seeds with a corpus frequency above this threshold are common, and are joined on more specific keys."""

    def __post_init__(self) -> None:
        if self.min_words < 3 or self.common_above < 1:
            raise ValueError(
                "min_words must be at least 3, and common_above at least 1"
            )
        if not 0.5 <= self.min_identity <= 1:
            raise ValueError("min_identity must lie between 0.5 and 1")

    def allows(self, edits: int, length: int) -> bool:
        return length - edits >= self.min_identity * length

    def least_shared(self, k: int) -> int:
        """Return a lower bound on the k-mers a passage shares with its source. Only meaningful if positive."""
        return (
            math.ceil(round(self.min_words * (1 - k * (1 - self.min_identity)), 9))
            - k
            + 1
        )

    @cached_property
    def seed_words(self) -> int:
        """Seed length that guarantees a hit wherever a passage's edits fall, e.g. 4 for 50 words at identity 0.8."""
        return next(
            k for k in range(_MAX_SEED_LENGTH, 0, -1) if self.least_shared(k) > 0
        )

    @cached_property
    def chain_seeds(self) -> int:
        """Minimum seeds required to align a chain: half the passage minimum, as a wide gap may split a chain in two."""
        return math.ceil(self.least_shared(self.seed_words) / 2)

    @property
    def pair_distance(self) -> int:
        return self.min_words // 3


class Match(NamedTuple):
    """An exact match of ``length`` words, at ``start`` in a document and at ``source`` in an earlier one."""

    start: int
    source: int
    length: int


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def length(self) -> int:
        return self.end - self.start

    @property
    def score(self) -> int:
        """Number of matching words minus number of edits."""
        return self.length - 2 * self.edits


def align_chain(
    chain: Sequence[Match], words: list[int], source: list[int], rules: PassageRules
) -> Iterator[Alignment]:
    """Yield the passages along a chain by verifying its matches, merging across gaps and extending the ends."""
    matches = list(_verify_matches(chain, words, source))
    segments = _merge_adjacent_alignments(matches, words, source, rules)
    if passages := [
        segment for segment in segments if segment.length >= rules.min_words
    ]:
        # Bound each extension by the neighbouring passages so it cannot cross the gap into them.
        lower_bounds = (0, *(segment.end for segment in passages))
        upper_bounds = (*(segment.start for segment in passages[1:]), None)
        passages = [
            _extend_within_bounds(*bounded, words, source, rules)
            for bounded in zip(passages, lower_bounds, upper_bounds)
        ]
    elif not _has_enough_shared_words(words, source, rules):
        return
    covered = bytearray(len(words))
    for passage in passages:
        covered[passage.start : passage.end] = b"\1" * passage.length
        yield passage
    # A short segment may still extend to a passage, either as a whole or from a single match, bypassing its gaps.
    for anchor in dict.fromkeys((*segments, *matches)):
        if not covered[anchor.start] and (
            passage := find_best_passage(anchor, words, source, rules, rules.min_words)
        ):
            covered[passage.start : passage.end] = b"\1" * passage.length
            yield passage


def _verify_matches(
    chain: Sequence[Match], words: list[int], source: list[int]
) -> Iterator[Alignment]:
    """Drop false matches and extend the rest forward while the words are equal, even into the next match."""
    end = source_end = 0
    for start, source_start, length in chain:
        overlap = max(end - start, source_end - source_start, 0)
        if (
            overlap < length
            and words[start : start + length]
            == source[source_start : source_start + length]
        ):
            end = start + length
            source_end = source_start + length
            while (
                end < len(words)
                and source_end < len(source)
                and words[end] == source[source_end]
            ):
                end, source_end = end + 1, source_end + 1
            yield Alignment(start + overlap, end, source_start + overlap, source_end, 0)


def _merge_adjacent_alignments(
    matches: list[Alignment], words: list[int], source: list[int], rules: PassageRules
) -> list[Alignment]:
    """Merge adjacent alignments subject to ``min_identity``, starting with gaps a minimum-length passage could contain.

    A wider gap is treated as distinct text. It is bridged only if one side is too short to be a passage by itself
    and both sides score higher than the gap's edit distance.
    """

    def is_narrow_gap(left: Alignment, edits: int, right: Alignment) -> bool:
        return rules.allows(edits, rules.min_words)

    def is_bridgeable_gap(left: Alignment, edits: int, right: Alignment) -> bool:
        needs_merge = min(left.length, right.length) < rules.min_words and edits < min(
            left.score, right.score
        )
        return needs_merge or is_narrow_gap(left, edits, right)

    gap_distances = (
        edit_distance(words[a.end : b.start], source[a.source_end : b.source_start])
        for a, b in pairwise(matches)
    )
    segments = list(zip((0, *gap_distances), matches))
    for can_merge in (is_narrow_gap, is_bridgeable_gap):
        merged_segments: list[tuple[int, Alignment]] = []
        for gap_edits, segment in segments:
            while merged_segments and can_merge(
                previous := merged_segments[-1][1], gap_edits, segment
            ):
                merged = segment._replace(
                    start=previous.start, source_start=previous.source_start
                )
                merged = merged._replace(
                    edits=previous.edits + gap_edits + segment.edits
                )
                if not rules.allows(merged.edits, merged.length):
                    break
                gap_edits, segment = merged_segments.pop()[0], merged
            merged_segments.append((gap_edits, segment))
        segments = merged_segments
    return [segment for _, segment in segments]


def _has_enough_shared_words(
    words: list[int], source: list[int], rules: PassageRules
) -> bool:
    """Return whether a passage is possible, assuming every word that occurs in ``source`` can be aligned."""
    source_vocab = set(source)
    min_identity = rules.min_identity
    positions = [
        position for position, word in enumerate(words) if word in source_vocab
    ]
    min_prefix_score, left = math.inf, 0
    for count, position in enumerate(positions, 1):
        while position - positions[left] + 1 >= rules.min_words:
            min_prefix_score = min(
                min_prefix_score, left - min_identity * positions[left]
            )
            left = left + 1
        if count - min_identity * (position + 1) >= min_prefix_score - 1e-6:
            return True
    return False


def _extend_within_bounds(
    anchor: Alignment,
    lower_bound: int,
    upper_bound: int | None,
    words: list[int],
    source: list[int],
    rules: PassageRules,
) -> Alignment:
    shifted = anchor._replace(
        start=anchor.start - lower_bound, end=anchor.end - lower_bound
    )
    extended = find_best_passage(
        shifted, words[lower_bound:upper_bound], source, rules, rules.min_words
    )
    return extended._replace(
        start=extended.start + lower_bound, end=extended.end + lower_bound
    )


def find_best_passage(
    anchor: Alignment,
    words: list[int],
    source: list[int],
    rules: PassageRules,
    max_extension: int,
) -> Alignment | None:
    """Extend an alignment by up to ``max_extension`` words at each end and return the highest-scoring passage.

    The passage begins and ends with matching words. Return ``None`` if no extension satisfies the rules.
    """
    start, end, source_start, source_end, edits = anchor
    before = (
        words[max(start - max_extension, 0) : start][::-1],
        source[max(source_start - max_extension, 0) : source_start][::-1],
    )
    after = (
        words[end : end + max_extension],
        source[source_end : source_end + max_extension],
    )
    candidates = (
        Alignment(
            start - left,
            end + right,
            source_start - source_left,
            source_end + source_right,
            edits + left_edits + right_edits,
        )
        for (left, source_left, left_edits), (
            right,
            source_right,
            right_edits,
        ) in product(
            _find_extension_frontier(*before), _find_extension_frontier(*after)
        )
        if (length := end - start + left + right) >= rules.min_words
        and rules.allows(edits + left_edits + right_edits, length)
    )
    return max(
        candidates,
        key=lambda candidate: (candidate.score, -candidate.edits),
        default=None,
    )


def _find_extension_frontier(
    words: list[int], source: list[int]
) -> list[tuple[int, int, int]]:
    """Return the Pareto frontier (longest, fewest edits) of extensions ending in a match, as (length, source length, edits)."""
    frontier = [(0, 0, 0)]
    for prefix_length, (match_mask, vertical_pos, vertical_neg) in enumerate(
        _columns(words, source), 1
    ):
        best = None
        while match_mask:
            prefix_mask = match_mask ^ (match_mask - 1)
            match_mask = match_mask & (match_mask - 1)
            candidate = (
                prefix_length
                + (vertical_pos & prefix_mask).bit_count()
                - (vertical_neg & prefix_mask).bit_count(),
                prefix_mask.bit_length(),
            )
            best = min(best or candidate, candidate)
        if best:
            while frontier and frontier[-1][2] >= best[0]:
                frontier.pop()
            frontier.append((prefix_length, best[1], best[0]))
    return frontier


def edit_distance(words: list[int], source: list[int]) -> int:
    """Return the word-level Levenshtein distance."""
    distance = len(source)
    for prefix_length, (_, vertical_pos, vertical_neg) in enumerate(
        _columns(words, source), 1
    ):
        distance = prefix_length + vertical_pos.bit_count() - vertical_neg.bit_count()
    return distance


def _columns(words: list[int], source: list[int]) -> Iterator[tuple[int, int, int]]:
    """Yield one column of the edit distance matrix per word, encoded as bit vectors (Myers, 1999).

    Each column is three masks with one bit per source word: matches, vertical deltas of +1 and vertical deltas of -1.
    """
    word_masks: dict[int, int] = {}
    for position, word in enumerate(source):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(source)) - 1
    vertical_pos, vertical_neg = full_mask, 0
    for word in words:
        match_mask = word_masks.get(word, 0)
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos
            | match_mask
            | vertical_neg
        )
        horizontal_pos = (vertical_neg | ~(diagonal_zero | vertical_pos)) << 1 | 1
        horizontal_neg = (vertical_pos & diagonal_zero) << 1
        vertical_pos = (horizontal_neg | ~(diagonal_zero | horizontal_pos)) & full_mask
        vertical_neg = horizontal_pos & diagonal_zero & full_mask
        yield match_mask, vertical_pos, vertical_neg
