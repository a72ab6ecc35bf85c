"""Near-duplicate detection with an exact Jaccard join on word shingles, using count-vector R-trees."""

from sitemerge.llm.jaccard.join import JaccardJoin, drop_near_duplicates, jaccard_join

__all__ = ["JaccardJoin", "drop_near_duplicates", "jaccard_join"]
