"""Tests that counts observed during a write match a full scan and need no extra Spark job."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.ml.feature import VectorAssembler

from sitemerge.learning.classifier import fit_classifier, with_probability
from sitemerge.operators import counts
from sitemerge.operators.counts import SiteCounts, count_by_site
from sitemerge.runtime.scratch import materialize
from sitemerge.runtime.watching import WriteMetrics
from tests.support import assert_rows_equal

EVEN_ID_CONDITION = "id % 2 = 0"


@pytest.fixture
def rows(spark):
    return spark.range(60_000, numPartitions=4).selectExpr(
        """concat('site "', id % 30) AS site""", "id"
    )


def test_retried_tasks_are_not_double_counted(spark, rows, tmp_path):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                (tmp_path / f"failed-{TaskContext.get().partitionId()}").touch()
                raise OSError("a failure made up for the test")

    site_counts = SiteCounts("true", EVEN_ID_CONDITION)
    materialize(
        site_counts.over(rows)
        .mapInArrow(fail_first_attempt, rows.schema)
        .filter(EVEN_ID_CONDITION),
        "retried",
    )
    assert len(list(tmp_path.iterdir())) == 4
    observed = {
        "rows": site_counts.instead_of(rows, "true"),
        "even": site_counts.instead_of(rows, EVEN_ID_CONDITION),
    }
    assert all("weight" in df.columns for df in observed.values())
    assert_rows_equal(
        count_by_site(observed),
        count_by_site({"rows": rows, "even": rows.filter(EVEN_ID_CONDITION)}),
    )


def test_missing_or_inexact_counts_fall_back_to_scan(rows, monkeypatch):
    assert SiteCounts(EVEN_ID_CONDITION).instead_of(rows, EVEN_ID_CONDITION) is rows
    monkeypatch.setattr(counts, "MAX_WATCHED_SITES", 4)
    over_limit_counts = SiteCounts(EVEN_ID_CONDITION)
    materialize(over_limit_counts.over(rows), "many-sites")
    assert over_limit_counts.instead_of(rows, EVEN_ID_CONDITION) is rows


def test_write_metrics_return_none_on_timeout(monkeypatch):
    hung_thread = SimpleNamespace(start=lambda: None, join=lambda timeout: None)
    monkeypatch.setattr(
        "sitemerge.runtime.watching.threading",
        SimpleNamespace(Thread=lambda **_: hung_thread),
    )
    assert WriteMetrics("count(*)").figures() is None


def test_model_scoring_works_after_observed_write_in_same_session(spark):
    train_df = materialize(
        WriteMetrics("count(*)").over(
            spark.range(4).selectExpr("id", "id DIV 2 AS label")
        ),
        "watched",
    )
    model = fit_classifier(
        train_df,
        [],
        VectorAssembler(inputCols=["id"], outputCol="features"),
        penalty=1.0,
    )
    assert len(with_probability(train_df, model, "score").collect()) == 4
