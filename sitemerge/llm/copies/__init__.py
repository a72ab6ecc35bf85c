"""Exact de-duplication by sorting the texts themselves, in built-in functions only."""

from sitemerge.llm.copies.content_sort import (
    as_written,
    drop_copies,
    find_copies,
    without_case_and_spacing,
)

__all__ = ["as_written", "drop_copies", "find_copies", "without_case_and_spacing"]
