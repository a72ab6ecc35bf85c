"""Mix sources to target weights by allocating token budgets over a hierarchy of domains, languages and sources."""

from sitemerge.llm.mixing.budgets import ANY, Mixture
from sitemerge.llm.mixing.selection import Mix, mix_documents

__all__ = ["ANY", "Mix", "Mixture", "mix_documents"]
