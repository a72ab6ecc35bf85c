"""Quality filtering with text statistics and a decision list learned from labelled documents. No Python runs on executors."""

from sitemerge.llm.quality.decision_list import DecisionList
from sitemerge.llm.quality.rules import (
    judge_documents,
    keep_good_documents,
    learn_quality_rules,
)

__all__ = [
    "DecisionList",
    "judge_documents",
    "keep_good_documents",
    "learn_quality_rules",
]
