"""Separate a message's original text from quoted text, using email and forum quoting conventions."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Collection, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

_QUOTE_MARKER_PATTERN = re.compile(r"(?: {0,3}>)*")
_SAME_SENTENCE_PATTERN = r"(?:(?![.!?] [A-Z][a-z]* [a-z])[^:]){0,80}"
_ATTRIBUTION_PATTERN = re.compile(
    rf"\b(?:wrote|writes|said|a écrit|schrieb|escribió)\b{_SAME_SENTENCE_PATTERN}:\s*$"
)
_CODE_FENCE = "```"
_SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?]) |(?<=。)")
_DATED_ATTRIBUTION_PATTERN = re.compile(r"\s*(?:On|Am|Le|El) .{0,30}\d")
_SHORT_WORD = re.compile(r"\b\w{1,4}\.$")
_INITIAL = re.compile(r"\b[A-Z]\.$")


class Passage(NamedTuple):
    """A sentence or line, keyed by the hash of its normalized text. Depth 0 is unquoted; depth 2 is a nested quote."""

    depth: int
    key: int
    length: int
    doubtful_block: int
    """Hash of the enclosing quote block if that block has no attribution, otherwise 0."""


class _Line(NamedTuple):
    depth: int
    text: str
    markers: str
    doubtful_block: int = 0


def parse_message(
    text: str, own_blocks: Collection[int] = ()
) -> tuple[str, list[Passage]]:
    """Return the message text with quotes removed, and the distinct passages at each quote depth.

    Outside code fences, a quoted line starts with one ``>`` per level. The attribution ("Ann wrote:") is
    removed along with its quote. Blocks without an attribution are ambiguous (e.g. ``>= 18``) and are kept
    if their hash is in ``own_blocks``. Text without quotes is returned unchanged.
    """
    lines = list(_strip_attributions(list(_parse_quoted_lines(text))))
    paragraphs = groupby(
        lines, lambda line: (line.depth, line.doubtful_block, bool(line.text.strip()))
    )
    passages = {
        passage
        for _, paragraph in paragraphs
        for passage in _extract_passages(list(paragraph))
    }

    def is_original_text(line: _Line) -> bool:
        return not line.depth or line.doubtful_block in own_blocks

    if not all(map(is_original_text, lines)):
        parts = (
            "\n".join(line.markers + line.text for line in part)
            for is_original, part in groupby(lines, is_original_text)
            if is_original
        )
        text = "\n\n".join(part.strip("\r\n") for part in parts if part.strip())
    return text, sorted(passages)


def _parse_quoted_lines(text: str) -> Iterator[_Line]:
    in_fence = False
    for line in text.split("\n"):
        markers = "" if in_fence else _QUOTE_MARKER_PATTERN.match(line)[0]
        in_fence ^= (
            line.lstrip().startswith(_CODE_FENCE) and line.count(_CODE_FENCE) == 1
        )
        yield _Line(markers.count(">"), line[len(markers) :], markers)


def _strip_attributions(lines: Sequence[_Line]) -> Iterator[_Line]:
    """Remove attribution sentences, and flag top-level quote blocks without one as ambiguous."""
    attributions, depth_below = [], 0
    for line in reversed(lines):
        attributions.append(
            depth_below > line.depth and _ATTRIBUTION_PATTERN.search(line.text)
        )
        depth_below = line.depth if line.text.strip() else max(line.depth, depth_below)
    has_attribution = False
    for is_quoted, group in groupby(
        zip(lines, reversed(attributions)), lambda pair: pair[0].depth > 0
    ):
        block = list(group)
        block_hash = (
            _hash("\n".join(line.markers + line.text for line, _ in block))
            if is_quoted and not has_attribution
            else 0
        )
        has_attribution = any(attribution for _, attribution in block)
        for line, attribution in block:
            if not attribution:
                yield line._replace(doubtful_block=block_hash) if block_hash else line
            elif prefix := _strip_last_sentence(line.text[: attribution.start()]):
                yield line._replace(text=prefix, doubtful_block=block_hash)


def _strip_last_sentence(text: str) -> str:
    """Remove the last sentence from ``text``.

    A period after an initial is never a sentence boundary. In a dated email attribution
    ("On Jan. 5, ..."), neither is a period after a short word.
    """
    abbreviation_pattern = (
        _SHORT_WORD if _DATED_ATTRIBUTION_PATTERN.match(text) else _INITIAL
    )
    boundaries = (match.start() for match in _SENTENCE_END_PATTERN.finditer(text))
    return text[
        : max(
            (
                end
                for end in boundaries
                if not abbreviation_pattern.search(text, max(end - 6, 0), end)
            ),
            default=0,
        )
    ]


def _extract_passages(lines: Sequence[_Line]) -> Iterator[Passage]:
    """Yield a passage for each line and each sentence.

    Sentences still match after a quote is rewrapped; lines cover text without sentence punctuation.
    """
    normalized = [
        " ".join(unicodedata.normalize("NFKC", line.text).casefold().split())
        for line in lines
    ]
    for passage in filter(
        str.strip, (*normalized, *_SENTENCE_END_PATTERN.split(" ".join(normalized)))
    ):
        yield Passage(
            lines[0].depth, _hash(passage), len(passage), lines[0].doubtful_block
        )


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1
