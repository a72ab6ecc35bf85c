"""Substring deduplication: detect passages repeated across documents using collinear chaining."""

from sitemerge.llm.passages.alignment import PassageRules
from sitemerge.llm.passages.dedup import (
    cut_passages,
    find_passages,
    remove_repeated_passages,
)

__all__ = ["PassageRules", "cut_passages", "find_passages", "remove_repeated_passages"]
