"""Multi-pattern glob matching with a single Shift-And automaton (Baeza-Yates and Gonnet, 1992).

Each pattern has one start bit and one state bit per character it must consume; a star is a self-loop
on the preceding bit. Patterns are packed into as many 64-bit words as needed, and each input
character advances all of them in a few operations per word:

    state = ((state << 1) & steps[character]) | (state & loops[character])

``**`` matches any text, ``*`` matches any text without ``/`` or ``?``, and ``?`` matches any one character.
A backslash escapes the next character. A pattern must match the entire text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

from sitemerge.llm.common.arrays import sizes_to_offsets

NO_MATCH = -1

_TOKEN_PATTERN = re.compile(r"\*\*|\\.|.", re.DOTALL)
_WILDCARDS = ("**", "*", "?")
_SEPARATORS = "/?"
_MAX_STATE_WORDS_PER_BATCH = 1 << 18


def escape(text: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches ``text`` literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", text)


class GlobAutomaton:
    def __init__(self, patterns: Sequence[str]) -> None:
        tokenized = [_TOKEN_PATTERN.findall(pattern) for pattern in patterns]
        literals = {
            token[-1]
            for tokens in tokenized
            for token in tokens
            if token not in _WILDCARDS
        }
        # Each literal and separator gets its own character class. All other characters map to class 0.
        alphabet = sorted(literals | set(_SEPARATORS))
        class_ids = {
            character: class_id for class_id, character in enumerate(alphabet, 1)
        }
        self._alphabet = np.array([ord(character) for character in alphabet], np.uint32)
        non_separator_mask = np.ones(len(alphabet) + 1, bool)
        non_separator_mask[[class_ids[separator] for separator in _SEPARATORS]] = False

        n_bits = sum(
            1 + sum(token not in ("**", "*") for token in tokens)
            for tokens in tokenized
        )
        self._steps, self._loops = np.zeros(
            (2, len(alphabet) + 1, n_bits // 64 + 1), np.uint64
        )
        self._starts, self._ends = np.zeros((2, n_bits // 64 + 1), np.uint64)
        last_bits, bit = [], -1
        for tokens in tokenized:
            bit += 1
            _set_bit(self._starts, ..., bit)
            for token in tokens:
                if token in ("**", "*"):
                    _set_bit(
                        self._loops, ... if token == "**" else non_separator_mask, bit
                    )
                else:
                    bit += 1
                    _set_bit(
                        self._steps, ... if token == "?" else class_ids[token[-1]], bit
                    )
            _set_bit(self._ends, ..., bit)
            last_bits.append(bit)
        self._last_bits = np.array(last_bits, np.int64)

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or NO_MATCH."""
        batch_size = max(_MAX_STATE_WORDS_PER_BATCH // len(self._starts), 1)
        matches = np.full(len(texts), NO_MATCH, np.int32)
        for start in range(0, len(texts), batch_size):
            accepted = self._run(texts[start : start + batch_size]) & self._ends
            matched_rows = np.flatnonzero(accepted.any(axis=1))
            word_idx = (accepted[matched_rows] != 0).argmax(axis=1)
            bits = accepted[matched_rows, word_idx]
            trailing_zeros = np.bitwise_count(~bits & (bits - np.uint64(1)))
            matches[start + matched_rows] = np.searchsorted(
                self._last_bits, 64 * word_idx + trailing_zeros
            )
        return matches

    def _run(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's final state. Texts advance in lockstep, longest first so the active ones form a slice."""
        lengths = np.array([len(text) for text in texts])
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        rank = np.searchsorted(self._alphabet, code_points, "right")
        class_ids = np.where(self._alphabet[rank - 1] == code_points, rank, 0)
        order = np.argsort(-lengths)
        offsets = sizes_to_offsets(lengths)[order]
        states = np.tile(self._starts, (len(texts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        ):
            state = states[:n_active]
            char_class = class_ids[offsets[:n_active] + position]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state[:] = (shifted & self._steps[char_class]) | (
                state & self._loops[char_class]
            )
        return states[np.argsort(order)]


def _set_bit(masks: np.ndarray, rows: object, bit: int) -> None:
    masks[rows, bit // 64] |= np.uint64(1 << (bit % 64))
