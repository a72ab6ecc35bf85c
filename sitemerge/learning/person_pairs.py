"""Candidate pair generation (blocking) and comparison features for person matching.

A *record* is a distinct site and profile. Persons with identical profiles at one site are deduplicated
into a single record, so repeated placeholder registrations are compared only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.learning.person_profiles import PersonProfiles
from sitemerge.operators.lookup import lookup_join
from sitemerge.operators.pairing import join_in_tiles
from sitemerge.runtime.scratch import materialize


class BlockingKey(NamedTuple):
    """A blocking rule. Two records that agree on ``parts`` are paired if at least one satisfies ``needed_if``."""

    kind: str
    parts: Sequence[str]
    needed_if: str = "true"


_FULL_NAME = ("least(name.given, name.family)", "greatest(name.given, name.family)")
_YEAR = "year(birthdate)"
_MONTH = "month(birthdate)"
_DAY = "day(birthdate)"

# Each key is selective, and together they tolerate an error in any single field. Given and family name share
# keys because they get swapped, as do day and month. A 1 January birthdate is treated as an estimate.
BLOCKING_KEYS = (
    BlockingKey(
        "name, day and month",
        (*_FULL_NAME, f"least({_DAY}, {_MONTH})", f"greatest({_DAY}, {_MONTH})"),
    ),
    BlockingKey("name, year and month", (*_FULL_NAME, _YEAR, _MONTH)),
    BlockingKey("name, year and day", (*_FULL_NAME, _YEAR, _DAY)),
    BlockingKey(
        "name, year", (*_FULL_NAME, _YEAR), needed_if="dayofyear(birthdate) = 1"
    ),
    BlockingKey("name", _FULL_NAME, needed_if="birthdate IS NULL"),
    BlockingKey("name, village", (*_FULL_NAME, "address.village")),
    BlockingKey("name part, birthdate", ("name.given", "birthdate")),
    BlockingKey("name part, birthdate", ("name.family", "birthdate")),
    BlockingKey("name part, street", ("name.given", "address.street")),
    BlockingKey("name part, street", ("name.family", "address.street")),
    BlockingKey("name part, year, village", ("name.given", _YEAR, "address.village")),
    BlockingKey("name part, year, village", ("name.family", _YEAR, "address.village")),
    BlockingKey("birthdate, village", ("birthdate", "address.village")),
)

# Keys that unrelated persons share by chance. One pair per value gives the model hard negatives.
COINCIDENTAL_MATCH_KEYS = (
    BlockingKey("name", _FULL_NAME),
    BlockingKey("given name", ("name.given",)),
    BlockingKey("family name", ("name.family",)),
    BlockingKey("birthdate", ("birthdate",)),
    BlockingKey("street", ("address.street",)),
    BlockingKey("village", ("address.village",)),
)


def _within_edit_distance_sql(max_distance: int, left: str, right: str) -> str:
    return f"levenshtein({left}, {right}, {max_distance}) >= 0"


def _char_ngrams_sql(text: str) -> str:
    """Return SQL for a string's distinct character unigrams and bigrams. Unigrams are robust to transpositions."""
    bigrams = f"zip_with(split(' ' || {text}, ''), split({text} || ' ', ''), (letter, next) -> letter || next)"
    return f"array_union(split({text}, ''), {bigrams})"


def _dice_similarity_sql(left: str, right: str) -> str:
    """Return SQL for the Dice coefficient of two n-gram sets: 0 (disjoint) to 1, or 0.5 if either is null."""
    intersection_size = f"size(array_intersect({left}, {right}))"
    return f"if({left} IS NULL OR {right} IS NULL, 0.5, 2 * {intersection_size} / (size({left}) + size({right})))"


def _name_similarity_sql(combine_fn: str) -> str:
    direct = f"{combine_fn}({_dice_similarity_sql('x.given', 'y.given')}, {_dice_similarity_sql('x.family', 'y.family')})"
    swapped = f"{combine_fn}({_dice_similarity_sql('x.given', 'y.family')}, {_dice_similarity_sql('x.family', 'y.given')})"
    return f"greatest({direct}, {swapped})"


# Comparisons of two names or two addresses, ``x`` and ``y``. A record pair takes the maximum over its variants.
_NAME_COMPARISONS = {
    "closer_part": _name_similarity_sql("greatest"),
    "further_part": _name_similarity_sql("least"),
    "equal_middle": "x.middle = y.middle",
    "near_middle": _within_edit_distance_sql(2, "x.middle", "y.middle"),
}
_ADDRESS_COMPARISONS = {
    "near_street": _within_edit_distance_sql(1, "x.street", "y.street"),
    "equal_village": "x.village = y.village",
    "equal_postcode": "x.postcode = y.postcode",
}

_IS_BIRTHDATE_ESTIMATED = "(dayofyear(a.birthdate) = 1 OR dayofyear(b.birthdate) = 1)"
_IS_DAY_MONTH_SWAPPED = (
    "date_format(a.birthdate, 'yyyyMMdd') = date_format(b.birthdate, 'yyyyddMM')"
)

# Model features for a pair of records ``a`` and ``b``. Null features are filled with 0.
COMPARISON_FEATURES = {
    "closer_name_part": "coalesce(closer_part, 0.5)",
    "further_name_part": "coalesce(further_part, 0.5)",
    "same_name_but_for_slips": "further_part >= 0.65",
    "same_middle_name": "equal_middle",
    "other_middle_name": "NOT near_middle",
    "other_gender": "a.gender != b.gender",
    "same_birthdate": f"a.birthdate = b.birthdate AND NOT {_IS_BIRTHDATE_ESTIMATED}",
    "same_estimated_year": f"year(a.birthdate) = year(b.birthdate) AND {_IS_BIRTHDATE_ESTIMATED}",
    "slip_in_birthdate": f"""a.birthdate != b.birthdate AND NOT {_IS_BIRTHDATE_ESTIMATED} AND (
        levenshtein(string(a.birthdate), string(b.birthdate)) = 1 OR {_IS_DAY_MONTH_SWAPPED}
        OR abs(datediff(a.birthdate, b.birthdate)) <= 31)""",
    "unknown_birthdate": "a.birthdate IS NULL OR b.birthdate IS NULL",
    "years_apart": "log1p(abs(year(a.birthdate) - year(b.birthdate)))",
    "same_street": "near_street",
    "same_village": "equal_village",
    "same_postcode": "equal_postcode",
    "unknown_address": "a.addresses IS NULL OR b.addresses IS NULL",
    "crowd": "log(smallest_block / 2)",
    "lookalikes": "log(a.persons) + log(b.persons)",
}


def generate_candidate_pairs(records: PersonProfiles) -> DataFrame:
    """Generate cross-site record pairs that share a blocking key, plus a sample of coincidental matches.

    Returns ``one`` and ``other``, the site and id of each record with the lower site first, and the size of
    the ``smallest_block`` they share. Blocks are never truncated; large ones are split across tasks.
    """
    variants = records.persons.select("site", "id", "birthdate")
    for variant_df, column in ((records.names, "name"), (records.addresses, "address")):
        variants = variants.join(
            variant_df.withColumnRenamed("variant", column), ["id", "site"], "left"
        )
    variants = materialize(variants, "combinations")
    blocks = materialize(_assign_blocks(variants, BLOCKING_KEYS), "blocks")
    probe_records = blocks.filter("needed").selectExpr("block", "record AS seeker")
    blocked_pairs = join_in_tiles(
        probe_records, blocks.drop("needed"), ["block"], count_as="size"
    )
    coincidental_pairs = (
        _assign_blocks(variants, COINCIDENTAL_MATCH_KEYS)
        .groupBy("block")
        .agg(F.count("*"), F.min("record"), F.max("record"))
    )
    return (
        blocked_pairs.selectExpr(
            "size", "least(seeker, record) AS one", "greatest(seeker, record) AS other"
        )
        .union(coincidental_pairs.drop("block"))
        .filter("one.site < other.site")
        .groupBy("one", "other")
        .agg(F.min("size").alias("smallest_block"))
    )


def _assign_blocks(variants: DataFrame, keys: Sequence[BlockingKey]) -> DataFrame:
    """Return distinct (``record``, ``block``, ``needed``) rows, skipping blocking keys with a null part."""
    block_structs = ", ".join(
        f"struct(if({' OR '.join(f'{part} IS NULL' for part in parts)}, NULL, xxhash64('{kind}', {', '.join(parts)}))"
        f" AS block, {needed_if} AS needed)"
        for kind, parts, needed_if in keys
    )
    blocks = variants.selectExpr(
        "struct(site, id) AS record", f"inline(array({block_structs}))"
    )
    return blocks.filter("block IS NOT NULL").distinct()


def compare_pairs(
    pairs: DataFrame, records: PersonProfiles, *passthrough_exprs: str
) -> DataFrame:
    """Return ``passthrough_exprs`` and the numeric ``COMPARISON_FEATURES`` for each of the materialized ``pairs``."""
    ngram_struct_prefix = f"struct({_char_ngrams_sql('variant.given')} AS given, {_char_ngrams_sql('variant.family')} AS family"
    names = records.names.withColumn(
        "variant", F.expr(f"{ngram_struct_prefix}, variant.middle)")
    )
    compared_pairs = pairs
    for variants, comparisons in (
        (names, _NAME_COMPARISONS),
        (records.addresses, _ADDRESS_COMPARISONS),
    ):
        compared_pairs = compared_pairs.join(
            _best(pairs, variants, comparisons), ["one", "other"], "left"
        )
    for key_col, side in (("one", "a"), ("other", "b")):
        person_structs = records.persons.selectExpr(
            "site", "id", f"struct(*) AS {side}"
        )
        compared_pairs = lookup_join(
            compared_pairs,
            person_structs,
            {f"{key_col}.id": "id", f"{key_col}.site": "site"},
            "inner",
        )
    feature_exprs = (
        f"coalesce(double({expr}), 0D) AS {name}"
        for name, expr in COMPARISON_FEATURES.items()
    )
    return compared_pairs.selectExpr(*passthrough_exprs, *feature_exprs)


def _best(
    pairs: DataFrame, variants: DataFrame, comparisons: Mapping[str, str]
) -> DataFrame:
    for key_col, alias in (("one", "x"), ("other", "y")):
        pairs = pairs.join(
            variants.selectExpr(
                f"struct(site, id) AS {key_col}", f"variant AS {alias}"
            ),
            key_col,
        )
    return pairs.groupBy("one", "other").agg(
        *(F.expr(f"max({expr}) AS {name}") for name, expr in comparisons.items())
    )
