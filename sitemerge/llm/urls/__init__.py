"""URL filtering with a bit-parallel glob automaton that evaluates all rules simultaneously."""

from sitemerge.llm.urls.filters import ALLOW, BLOCK, GlobRule, SiteRule, judge_urls

__all__ = ["ALLOW", "BLOCK", "GlobRule", "SiteRule", "judge_urls"]
