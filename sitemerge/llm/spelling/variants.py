"""From texts to a vocabulary, and from that to each word's usual form."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitemerge.llm.common.tasks import map_batches, save
from sitemerge.llm.spelling.blocks import BLOCK, MAX_BLOCK_WORDS, assign_words_to_blocks
from sitemerge.llm.spelling.tiles import NEIGHBOURHOOD_SCHEMA, compare_blocks
from sitemerge.operators.frames import union_all
from sitemerge.operators.graphs import find_roots
from sitemerge.operators.lookup import lookup_join
from sitemerge.runtime.scratch import release_materialized

# The letters of ASCII and the upper quarter of Latin-1.
LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

# Among shorter words, most that are one edit apart are different words.
MIN_LENGTH = 7


def letter_runs(
    documents: DataFrame, min_length: int = MIN_LENGTH, letter: str = LATIN_LETTER
) -> DataFrame:
    """One row (``doc_id``, ``word``) per maximal run of at least ``min_length`` letters, with A-Z in lower case.

    Null and blank texts have none, long ones are read whole, and repeated rows count as often as they come.
    Other columns are ignored.
    """
    runs = F.regexp_extract_all(
        "text", F.lit(build_token_pattern(min_length, letter)), 0
    )
    # Unlike explode, explode_outer is given no filter that would evaluate the pattern a second time.
    found = documents.select("doc_id", F.explode_outer(runs).alias("run")).filter(
        "run IS NOT NULL"
    )
    return found.select("doc_id", normalize_token("run").alias("word"))


def build_token_pattern(min_length: int, letter: str) -> str:
    return f"{letter}{{{max(min_length, 1)},}}"


def normalize_token(run: str) -> Column:
    is_ascii = F.octet_length(run) == F.length(run)
    return F.when(is_ascii, F.lower(run)).otherwise(
        F.translate(run, ascii_uppercase, ascii_lowercase)
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = 2
) -> DataFrame:
    """Each ``word`` of at least ``min_length`` code points that occurs ``n`` >= ``min_count`` times."""
    counted = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    return counted.filter((F.length("word") >= min_length) & (F.col("n") >= min_count))


def group_variants(
    vocabulary: DataFrame, dominance: int = 10, *, block_words: int = MAX_BLOCK_WORDS
) -> DataFrame:
    """One row per ``word`` of a vocabulary with counts ``n``, naming the word that it is probably a misspelling of.

    Two words are *near* if one inserted, deleted or replaced code point turns one into the other. ``n_near``
    counts a word's near words. The most frequent of them, at a tie the first in code-point order, is its ``form``
    if that is at least ``dominance`` times as frequent; else ``form`` and its count ``form_n`` are null. ``root``
    is where following forms ends, so words with one root are a group.

    Rows with a null word or without a positive count take no part, and the counts of a repeated word add
    up. Words may have any length. Other columns are ignored, and an empty vocabulary gives no rows.
    ``block_words`` changes only how the work is cut.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or words could be each other's form"
        )
    counted = vocabulary.select("word", F.col("n").cast("long")).filter(
        "word IS NOT NULL AND n > 0"
    )
    words = save(counted.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    passes = assign_words_to_blocks(words, block_words)
    members = (
        union_all(passes)
        .filter("NOT crowded")
        .drop("crowded")
        .repartition(*BLOCK)
        .sortWithinPartitions(*BLOCK)
    )
    neighbourhoods = (
        map_batches(members, compare_blocks, NEIGHBOURHOOD_SCHEMA)
        .groupBy("word")
        .agg(
            F.sum("n_near").alias("n_near"),
            F.expr("min(struct(-best_n AS rarity, best, best_n)) AS nearest"),
        )
    )
    dominant = F.when(
        F.col("nearest.best_n") >= F.try_multiply("n", F.lit(dominance)),
        F.col("nearest"),
    )
    judged = words.join(neighbourhoods, "word", "left").fillna({"n_near": 0})
    judged = judged.withColumns(
        {"form": dominant["best"], "form_n": dominant["best_n"]}
    ).drop("nearest")
    forms = save(judged, "forms")
    release_materialized(words, *passes)

    roots = find_roots(
        forms.filter("form IS NOT NULL").selectExpr("word AS node", "form AS parent")
    )
    return lookup_join(forms, roots.select("node", "top"), {"word": "node"}).selectExpr(
        "word", "form", "coalesce(top, word) AS root", "n", "n_near", "form_n"
    )
