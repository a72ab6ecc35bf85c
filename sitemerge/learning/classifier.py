"""Logistic regression helpers shared by both training jobs."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitemerge.operators.frames import union_all
from sitemerge.runtime import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its scored rows and its holdout metrics (None where undefined)."""

    model: PipelineModel
    scored: DataFrame
    metrics: Mapping[str, float | None]

    def save(self, output_dir: str) -> None:
        """Write ``model`` (for ``PipelineModel.load``) and ``metrics.json`` into a new folder."""
        self.model.save(f"{output_dir}/model")
        files.create_text_file(
            self.scored.sparkSession,
            f"{output_dir}/metrics.json",
            json.dumps(self.metrics),
        )
        log.info("saved the model in %s; held out: %s", output_dir, self.metrics)


def fit_classifier(
    train_df: DataFrame,
    prior_examples: Sequence[Mapping[str, float]],
    encoder: Transformer,
    penalty: float,
) -> PipelineModel:
    """Fit an L2-regularised logistic regression of the binary ``label`` on the ``features`` from ``encoder``.

    ``prior_examples`` are a few synthetic rows covering both classes, which keep the fit well-defined on any input.
    """
    single_row_df = train_df.sparkSession.range(1, numPartitions=1)
    prior_dfs = (
        single_row_df.select(
            *(F.lit(value).alias(name) for name, value in example.items())
        )
        for example in prior_examples
    )
    estimator = LogisticRegression(
        family="binomial", regParam=penalty, maxIter=50, tol=1e-4
    )
    model = estimator.fit(encoder.transform(union_all([train_df, *prior_dfs])))
    # The training summary references the session, which cannot be serialised for tasks once it has observed a metric.
    model._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
    return PipelineModel([encoder, model])


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
