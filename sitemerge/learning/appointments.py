"""A cross-site appointment no-show model that replaces per-site risk scores."""

from __future__ import annotations

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.functions.dates import seconds_between
from sitemerge.learning.classifier import (
    TrainingResult,
    fit_classifier,
    with_probability,
)
from sitemerge.operators.as_of import add_totals_as_of
from sitemerge.runtime.scratch import materialize
from sitemerge.sources.database import Database

CATEGORICAL_FEATURES = ("site", "service", "kind")
NUMERIC_FEATURES = ("log_months_ahead", "past_miss_odds")
NUM_HASHED_FEATURES = 4096
L2_PENALTY = 0.01

# Pseudo-counts that smooth a patient's history, so a single no-show does not imply a 100% no-show rate.
PRIOR_MISSED_COUNT = 1.5
PRIOR_ATTENDED_COUNT = 4.5

SECONDS_PER_MONTH = 30 * 86400


def build_appointment_features(sites: Database) -> DataFrame:
    """Build the label (``missed``) and features as of booking time for non-voided appointments with both dates set.

    The booking time of an appointment entered retroactively is capped at its start time. This prevents
    its own outcome, or that of any later appointment, from leaking into its history.
    """
    appointments = sites.rows(
        "patient_appointment",
        "patient_id",
        "start_date_time AS start",
        "least(date_appointment_scheduled, start_date_time) AS booked",
        "string(appointment_service_id) AS service",
        "appointment_kind AS kind",
        "CASE status WHEN 'Missed' THEN 1 WHEN 'Completed' THEN 0 END AS missed",
        where="voided = 0 AND patient_id IS NOT NULL AND start_date_time IS NOT NULL"
        " AND date_appointment_scheduled IS NOT NULL",
    )
    appointments = materialize(appointments, "appointments")
    outcomes = appointments.filter("missed IS NOT NULL").selectExpr(
        "patient_id",
        "site",
        "start AS booked",
        "missed AS past_missed",
        "1 - missed AS past_kept",
    )
    lead_time_months = (
        seconds_between(F.col("booked"), F.col("start")) / SECONDS_PER_MONTH
    )
    return add_totals_as_of(
        appointments, outcomes, ["patient_id", "site"], "booked"
    ).withColumns(
        {
            "log_months_ahead": F.log1p(lead_time_months),
            "past_miss_odds": F.log(
                (F.col("past_missed") + PRIOR_MISSED_COUNT)
                / (F.col("past_kept") + PRIOR_ATTENDED_COUNT)
            ),
        }
    )


def train_no_show_model(sites: Database, cutoff: date) -> TrainingResult:
    """Train on appointments that start before ``cutoff`` and predict a no-show ``risk`` for the rest."""
    appointments = materialize(
        build_appointment_features(sites), "appointment-features"
    )
    is_before_cutoff = F.to_date("start") < F.lit(cutoff)
    train_df = appointments.filter(
        is_before_cutoff & F.col("missed").isNotNull()
    ).withColumn("label", F.col("missed"))
    encoder = FeatureHasher(
        inputCols=[*CATEGORICAL_FEATURES, *NUMERIC_FEATURES],
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    model = fit_classifier(train_df, [{"label": 0}, {"label": 1}], encoder, L2_PENALTY)

    scored_df = with_probability(appointments.filter(~is_before_cutoff), model, "risk")
    scored_df = scored_df.selectExpr(
        "site", "id AS patient_appointment_id", "missed", "risk"
    )
    return TrainingResult(
        model, scored_df, _evaluate(scored_df.filter("missed IS NOT NULL"))
    )


def _evaluate(labelled_df: DataFrame) -> dict[str, float | None]:
    class_counts = dict(labelled_df.groupBy("missed").count().collect())
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="missed"
    )
    auc = evaluator.evaluate(labelled_df) if len(class_counts) == 2 else None
    return {"labelled": sum(class_counts.values()), "area_under_roc": auc}
