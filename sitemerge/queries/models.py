"""Train a model on all sites, save it with its holdout metrics, and return its predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sitemerge.learning.appointments import train_no_show_model
from sitemerge.learning.person_matching import train_person_matcher
from sitemerge.runtime.scratch import new_output_folder
from sitemerge.sources.extracts import Extract

DEFAULT_CUTOFF = "2024-07-01"


def learn_person_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return pairs of likely duplicate persons across sites, matched on name, birthdate and address."""
    training_result = train_person_matcher(Extract(spark, data_dir).sites())
    training_result.save(output_dir or new_output_folder(spark, "person-matches"))
    return training_result.scored


def learn_missed_appointment_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict no-show risk for appointments on or after ``cutoff``, using a model trained on earlier ones."""
    training_result = train_no_show_model(
        Extract(spark, data_dir).sites(), date.fromisoformat(cutoff)
    )
    training_result.save(output_dir or new_output_folder(spark, "appointment-risk"))
    return training_result.scored
