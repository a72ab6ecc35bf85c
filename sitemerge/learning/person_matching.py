"""Cross-site record linkage of persons, based only on their profiles.

National IDs are used only as labels. Persons whose ID ends in certain digits form the holdout set:
pairs that include one are excluded from training, and the model is evaluated on them.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.audits.origins import national_numbers
from sitemerge.learning.classifier import (
    TrainingResult,
    fit_classifier,
    with_probability,
)
from sitemerge.learning.person_pairs import (
    COMPARISON_FEATURES,
    generate_candidate_pairs,
    compare_pairs,
)
from sitemerge.learning.person_profiles import build_person_profiles
from sitemerge.operators.lookup import lookup_join
from sitemerge.operators.pairing import join_in_tiles
from sitemerge.runtime.scratch import materialize
from sitemerge.runtime.threads import run_parallel
from sitemerge.sources.database import Database

HOLDOUT_CONDITION = "right(number, 1) IN ('0', '1', '2')"
L2_PENALTY = 0.003

# False positives cost more than false negatives. The match threshold is the lowest of these values that
# reaches the target precision on the training pairs, falling back to the highest.
CANDIDATE_THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9)
TARGET_PRECISION = 0.94

# Unambiguous synthetic examples that keep the model sound when labels are scarce or all of one class:
# records that agree on every field, unrelated persons who share one name part, and a placeholder
# profile shared by fifty persons at each site. Omitted features default to 0.
_FULL_AGREEMENT_FEATURES = dict.fromkeys(
    (
        "closer_name_part",
        "further_name_part",
        "same_name_but_for_slips",
        "same_birthdate",
        "same_street",
    ),
    1,
)
PRIOR_EXAMPLES = (
    {"label": 1, **_FULL_AGREEMENT_FEATURES},
    {"label": 0, "closer_name_part": 1, "other_gender": 1, "years_apart": 3},
    {"label": 0, **_FULL_AGREEMENT_FEATURES, "lookalikes": 2 * math.log(50)},
)


def train_person_matcher(sites: Database) -> TrainingResult:
    """Train on persons with a national ID and return all person pairs predicted to match."""
    profiles = build_person_profiles(sites)
    persons = _with_national_ids(profiles.persons, sites)
    train_national_id = F.expr(f"if({HOLDOUT_CONDITION}, NULL, number)")
    records = persons.groupBy(
        "site", "profile", "gender", "birthdate", "addresses"
    ).agg(
        F.min("id").alias("id"),
        F.count("*").alias("persons"),
        F.min(train_national_id).alias("number"),
        (F.min(train_national_id) == F.max(train_national_id)).alias(
            "is_one_individual"
        ),
    )
    records = profiles.only(materialize(records, "records"))

    key_exprs = (
        "a.site AS site_a",
        "a.id AS record_a",
        "b.site AS site_b",
        "b.id AS record_b",
    )
    label_expr = "double(a.number = b.number) * double(a.is_one_individual AND b.is_one_individual) AS label"
    pairs = materialize(generate_candidate_pairs(records), "candidates")
    pairs = materialize(compare_pairs(pairs, records, *key_exprs, label_expr), "pairs")
    train_df = pairs.filter("label IS NOT NULL").select("label", *COMPARISON_FEATURES)
    prior_examples = [
        {column: float(example.get(column, 0)) for column in train_df.columns}
        for example in PRIOR_EXAMPLES
    ]
    encoder = VectorAssembler(inputCols=list(COMPARISON_FEATURES), outputCol="features")
    model = fit_classifier(train_df, prior_examples, encoder, L2_PENALTY)

    scored_pairs = with_probability(pairs, model, "score")
    threshold = _select_match_threshold(scored_pairs.filter("label IS NOT NULL"))
    model.stages[-1].setThreshold(threshold)
    matches = materialize(
        _expand_to_person_pairs(
            scored_pairs.filter(F.col("score") > threshold), persons, records.persons
        ),
        "matches",
    )
    scored_df = matches.select("site_a", "person_a", "site_b", "person_b", "score")
    return TrainingResult(model, scored_df, _evaluate(matches, persons))


def _with_national_ids(persons: DataFrame, sites: Database) -> DataFrame:
    """Add each person's first national ID, if any, as ``number``."""
    national_ids = national_numbers(sites).groupBy(
        F.col("patient_id").alias("person"), "site"
    )
    national_ids = national_ids.agg(
        F.min_by("number", "id").alias("number")
    ).withColumnRenamed("person", "id")
    return materialize(persons.join(national_ids, ["id", "site"], "left"), "profiles")


def _select_match_threshold(labelled_df: DataFrame) -> float:
    precisions = labelled_df.agg(
        *(
            F.avg(F.when(F.col("score") > threshold, F.col("label")))
            for threshold in CANDIDATE_THRESHOLDS
        )
    ).first()
    eligible_thresholds = (
        threshold
        for threshold, precision in zip(CANDIDATE_THRESHOLDS, precisions)
        if precision is None or precision >= TARGET_PRECISION
    )
    return next(eligible_thresholds, CANDIDATE_THRESHOLDS[-1])


def _expand_to_person_pairs(
    matches: DataFrame, persons: DataFrame, records: DataFrame
) -> DataFrame:
    """Expand matched record pairs to person pairs, including the national IDs of holdout persons."""
    members = lookup_join(
        persons,
        records.selectExpr("site", "profile", "id AS record"),
        ["site", "profile"],
        "inner",
    )
    members = materialize(members.select("site", "record", "id", "number"), "members")
    matches = matches.select("site_a", "record_a", "site_b", "record_b", "score")
    for side in "ab":
        side_members = members.selectExpr(
            f"site AS site_{side}",
            f"record AS record_{side}",
            f"id AS person_{side}",
            f"if({HOLDOUT_CONDITION}, number, NULL) AS number_{side}",
        )
        matches = join_in_tiles(
            matches, side_members, [f"record_{side}", f"site_{side}"]
        )
    return matches


def _evaluate(matches: DataFrame, persons: DataFrame) -> dict[str, float | None]:
    """Compute holdout precision and recall. True pairs are counted per national ID rather than enumerated."""
    holdout_counts = persons.filter(HOLDOUT_CONDITION).groupBy("number", "site").count()
    pair_counts = holdout_counts.groupBy("number").agg(
        F.expr("(sum(count) * sum(count) - sum(count * count)) div 2 AS pairs")
    )
    (true_pairs,), (predicted_positives, true_positives) = run_parallel(
        matches.sparkSession,
        pair_counts.selectExpr("coalesce(sum(pairs), 0)").first,
        matches.selectExpr(
            "count(number_a = number_b)", "count_if(number_a = number_b)"
        ).first,
    )
    return {
        "true_pairs": true_pairs,
        "precision": (
            true_positives / predicted_positives if predicted_positives else None
        ),
        "recall": true_positives / true_pairs if true_pairs else None,
    }
