"""Replace spelling variants in document text with their root spelling.

The variants table grows with the corpus, so it is joined without broadcasting. A fixed-size bitmap prefilters the
tokens to a few candidates. Edits are keyed by text digest, so duplicate texts share one edit list.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitemerge.llm.common.tasks import save
from sitemerge.llm.spelling.variants import (
    LATIN_LETTER,
    MIN_LENGTH,
    build_token_pattern,
    normalize_token,
)
from sitemerge.operators.id_sets import prefilter_by_hash_ranges
from sitemerge.operators.lookup import lookup_join
from sitemerge.runtime.scratch import release_materialized

# Expand the sorted edits into a null-padded array with each replacement at its token's index.
_SPELLINGS_SQL = """flatten(transform(edits, (edit, i) -> array_append(
    array_repeat(string(NULL), edit.place - coalesce(get(edits, i - 1).place, -1) - 1), edit.spelling)))"""


def respell_documents(
    documents: DataFrame,
    variants: DataFrame,
    min_length: int = MIN_LENGTH,
    letter_pattern: str = LATIN_LETTER,
) -> DataFrame:
    """Replace each token that matches a ``word`` in ``variants`` with its ``root``.

    Initial capitals and all-caps are preserved. As in ``letter_runs``, case conversion applies only to A-Z.
    The remaining text (of any length), null and blank texts, duplicate rows and other columns are unchanged.
    Variants containing a null are ignored, and a word listed more than once uses its first root in sort order.
    Empty input returns no rows.
    """
    pattern = build_token_pattern(min_length, letter_pattern)
    tokens = F.regexp_extract_all("text", F.lit(pattern), 0)
    roots = save(
        variants.filter("root != word")
        .groupBy("word")
        .agg(F.min("root").alias("root")),
        "roots",
    )
    df = documents.select(
        F.struct("*").alias("document"),
        "text",
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )

    exploded = df.select(
        "digest", F.posexplode_outer(tokens).alias("place", "run")
    ).withColumn("word", normalize_token("run"))
    misspellings = lookup_join(
        prefilter_by_hash_ranges(exploded, roots, "word"), roots, ["word"], "inner"
    )
    sorted_edits = F.sort_array(
        F.collect_set(F.struct("place", _match_root_case_to_token().alias("spelling")))
    )
    edits = save(
        misspellings.groupBy("digest").agg(sorted_edits.alias("edits")), "edits"
    )
    release_materialized(roots)

    corrected_tokens = F.zip_with(
        F.expr(_SPELLINGS_SQL),
        tokens,
        lambda spelling, token: F.coalesce(spelling, token),
    )
    segments = F.zip_with(
        F.split("text", pattern),
        corrected_tokens,
        lambda gap, token: F.concat_ws("", gap, token),
    )
    text = F.when(F.isnull("edits"), F.col("text")).otherwise(
        F.array_join(segments, "")
    )
    corrected = lookup_join(df, edits, ["digest"]).select(
        F.col("document").withField("text", text).alias("document")
    )
    return corrected.select("document.*")


def _match_root_case_to_token() -> Column:
    uppercase_root = F.translate("root", ascii_lowercase, ascii_uppercase)
    return (
        F.when(F.expr("run != word AND run NOT RLIKE '[a-z]'"), uppercase_root)
        .when(
            F.expr("run RLIKE '^[A-Z]'"),
            F.overlay("root", F.substring(uppercase_root, 1, 1), 1),
        )
        .otherwise(F.col("root"))
    )
