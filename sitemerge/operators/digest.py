"""A distributed Bloom filter, stored as a table so that it scales to any size.

Each value sets a few bits within one 64-bit word (a register-blocked Bloom filter: Putze, Sanders
and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). Building is a bitwise-or
aggregation and probing is one join; the filter is never collected into a single process.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.runtime.session import enable_skew_join

# Together these give a false positive rate of about 0.4%.
VALUES_PER_WORD = 4
BITS_PER_VALUE = 6


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``size`` words, storing only the non-zero ones as (``word``, ``bits``) rows."""

    words: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BloomFilter:
        """Build a Bloom filter from the non-null values of a column, sized by their count."""
        non_null_df = df.filter(f"{column} IS NOT NULL")
        num_words = non_null_df.count() // VALUES_PER_WORD + 1
        hashed_df = non_null_df.selectExpr(*_build_word_and_mask_sql(column, num_words))
        return cls(
            hashed_df.groupBy("word")
            .agg(F.bit_or("mask").alias("bits"))
            .sortWithinPartitions("word"),
            num_words,
        )

    def flag_absent(self, df: DataFrame, column: str, flag_column: str) -> DataFrame:
        """Deduplicate rows and replace ``column`` with a flag that is true only if it is null or definitely absent.

        Duplicate rows probe the same word, so deduplication reuses the join's shuffle.
        Nulls are salted with a hash of their row so that they do not all land in one task.
        """
        enable_skew_join(df.sparkSession)
        other_columns = [name for name in df.columns if name != column]
        hashed_df = df.selectExpr(
            *other_columns, *_build_word_and_mask_sql(column, self.size)
        )
        hashed_df = hashed_df.withColumns(
            {
                "word": F.coalesce("word", F.xxhash64(*other_columns)),
                "mask": F.when(F.col("word").isNotNull(), F.col("mask")),
            }
        )
        probed_df = hashed_df.join(self.words, "word", "left")
        flagged_df = probed_df.selectExpr(
            "word",
            *other_columns,
            f"coalesce((bits & mask) != mask, true) AS {flag_column}",
        )
        return flagged_df.distinct().drop("word")


def _build_word_and_mask_sql(column: str, num_words: int) -> tuple[str, str]:
    word_sql = (
        f"if({column} IS NULL, NULL, pmod(xxhash64({column}), {num_words}L)) AS word"
    )
    # A second hash supplies the bit positions within the word, using six hash bits per position.
    positions = (
        f"int(shiftright(xxhash64('bits', {column}), {6 * index}) & 63)"
        for index in range(BITS_PER_VALUE)
    )
    return (
        word_sql,
        " | ".join(f"shiftleft(1L, {position})" for position in positions) + " AS mask",
    )
