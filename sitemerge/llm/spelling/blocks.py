"""Blocking for edit-distance matching: each pair of words one edit apart is counted in exactly one small block.

Let ``length`` be the length of the longer word in code points. If the first mismatch falls in the span from
``start`` to ``end``, both words share the prefix before the span and the suffix after it. A block contains all
words of ``length`` or ``length - 1`` that match outside one span. The initial spans are the two halves of a
word, and oversized blocks halve their span again. Skew, such as a prefix shared by a third of all words,
therefore costs a few extra passes instead of a quadratic number of comparisons, and no pair is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.llm.common.tasks import save
from sitemerge.operators.lookup import lookup_join

MAX_BLOCK_WORDS = 128
BLOCK = ("length", "start", "end", "outside")


def assign_words_to_blocks(
    vocabulary: DataFrame, block_words: int = MAX_BLOCK_WORDS
) -> list[DataFrame]:
    """Return one materialized DataFrame per pass, with a row (``word``, ``n``) for each word in each ``BLOCK``.

    Rows not flagged ``crowded`` are final. A final block has between two and ``block_words`` words, unless
    they differ at a single position, in which case the upper bound is the alphabet size plus one.
    """
    words = vocabulary.selectExpr(
        "word", "n", "explode(array(length(word), length(word) + 1)) AS length"
    )
    pending = words.selectExpr("*", "0 AS start", "length AS end")
    pass_results = []
    while True:
        members = _split_blocks(pending)
        sizes = members.groupBy(*BLOCK).agg(
            F.count("*").alias("size"), F.max(F.length("word")).alias("longest")
        )
        candidate_blocks = sizes.filter("size > 1 AND longest = length")
        candidate_blocks = candidate_blocks.selectExpr(
            *BLOCK, f"size > {block_words} AND end - start > 1 AS crowded"
        )
        pass_results.append(
            save(lookup_join(members, candidate_blocks, BLOCK, "inner"), "blocks")
        )
        pending = pass_results[-1].filter("crowded")
        if pending.isEmpty():
            return pass_results


def _split_blocks(members: DataFrame) -> DataFrame:
    """Split each block's span in half. Hash collisions merge blocks, which adds comparisons but no false matches."""
    midpoint = "start + shiftright(end - start, 1)"
    halves = members.selectExpr(
        "word",
        "n",
        "length",
        f"stack(2, start, {midpoint}, {midpoint}, end) AS (start, end)",
    )
    prefix_suffix_hash = F.expr(
        "xxhash64(left(word, start), right(word, length - end))"
    )
    return halves.filter("start < end").withColumn("outside", prefix_suffix_hash)
