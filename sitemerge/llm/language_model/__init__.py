"""Text scoring with an n-gram language model stored as Elias-Fano tries."""

from sitemerge.llm.language_model.model import (
    LanguageModel,
    score_documents,
    train_and_score,
    train_model,
)

__all__ = ["LanguageModel", "score_documents", "train_and_score", "train_model"]
