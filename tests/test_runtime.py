"""Test shared scratch storage and concurrent Spark actions."""

import time

import pytest

from sitemerge.operators.lookup import lookup_join
from sitemerge.runtime.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    release_materialized,
    scratch_scope,
    get_shared_folder,
)
from sitemerge.runtime.session import SKEW_JOIN_SETTINGS
from sitemerge.runtime.threads import parallel_map, once, working_ahead
from tests.support import list_input_files


def test_materialize_writes_to_shared_folder(spark):
    (file,) = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda conf, name, default=None: default
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(spark)


def test_release_deletes_materialized_files(spark):
    retained_df, released_df = (
        materialize(spark.range(3), "numbers") for _ in range(2)
    )
    release_materialized(released_df)
    assert all(path.exists() for path in list_input_files(retained_df))
    assert not any(path.exists() for path in list_input_files(released_df))


def test_only_materialized_tables_can_be_released(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    external_df = spark.read.parquet(str(tmp_path / "theirs"))
    with pytest.raises(KeyError):
        release_materialized(external_df)
    assert external_df.count() == 3


def test_scratch_scope_deletes_only_tables_created_by_its_threads(spark):
    existing_df = materialize(spark.range(3), "numbers")
    with scratch_scope(spark, "step"):
        scoped_dfs = parallel_map(
            spark,
            lambda num_rows: materialize(spark.range(num_rows), "numbers"),
            [1, 2],
        )
    assert not any(path.exists() for df in scoped_dfs for path in list_input_files(df))
    assert existing_df.count() == 3


def test_lookup_join_enables_skew_join_in_external_session(spark):
    external_session = spark.newSession()
    for name in SKEW_JOIN_SETTINGS:
        external_session.conf.set(name, "false")
    lookup_join(external_session.range(1), external_session.range(1), ["id"])
    assert {
        name: external_session.conf.get(name) for name in SKEW_JOIN_SETTINGS
    } == SKEW_JOIN_SETTINGS


class CountingStep:
    def __init__(self, fails: bool) -> None:
        self.fails, self.calls = fails, 0

    @once
    def result(self) -> int:
        self.calls += 1
        time.sleep(0.05)
        if self.fails:
            raise OSError("disk full")
        return self.calls


def test_step_runs_once_across_threads(spark):
    step = CountingStep(fails=False)
    assert parallel_map(spark, lambda _: step.result(), range(20)) == [1] * 20


def test_failed_step_is_not_retried():
    step = CountingStep(fails=True)
    for _ in range(2):
        with pytest.raises(OSError, match="disk full"):
            step.result()
    assert step.calls == 1


def test_failure_is_raised_in_input_order_and_cancels_pending_jobs(spark):
    def action(num_rows: int) -> int:
        return 6 // spark.range(num_rows, numPartitions=1).count()

    collected = []
    with pytest.raises(ZeroDivisionError), working_ahead(
        spark, action, [1, 2, 0, 10**15]
    ) as results:
        collected.extend(results)
    assert collected == [6, 3]


def test_threads_inherit_local_properties(spark):
    spark.sparkContext.setLocalProperty("purpose", "test")
    assert parallel_map(spark, spark.sparkContext.getLocalProperty, ["purpose"]) == [
        "test"
    ]
