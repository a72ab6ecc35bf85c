"""Spelling normalization: group rare variants in a corpus under frequent words one edit away."""

from sitemerge.llm.spelling.respelling import respell_documents
from sitemerge.llm.spelling.variants import count_words, group_variants, letter_runs

__all__ = ["count_words", "group_variants", "letter_runs", "respell_documents"]
