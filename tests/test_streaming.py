"""Test that streaming jobs converge to the batch result regardless of arrival order, batch size or restarts."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sitemerge.queries.expected import expected_sql
from sitemerge.queries.workspace import create_dry_run_merge
from sitemerge.schema import OBS
from sitemerge.streaming import counts, keys, observations, orders, tables
from sitemerge.streaming.feed import FileFeed
from tests.support import (
    assert_rows_equal,
    make_row,
    settings,
    write_extract,
    write_parquet_file,
)

NUM_DELIVERIES = 3


def test_late_row_with_lower_source_key_replaces_uuid_owner_and_reuses_its_id(
    spark, store, tmp_path
):
    people = [make_row(site, 1, voided=0) for site in "abc"]
    merge = create_dry_run_merge(
        spark,
        write_extract(
            tmp_path / "fixed",
            person=people,
            patient=people,
            obs=[make_row("central", 40)],
        ),
    )
    feed = FileFeed(spark, str(tmp_path / "feed"))
    results = []
    for site, concept_id in (("b", 2), ("c", 3), ("a", 1)):
        obs_row = {
            "site": site,
            "obs_id": 9,
            "person_id": 1,
            "uuid": "shared",
            "concept_id": concept_id,
        }
        write_parquet_file(
            Path(feed.folder, "obs.parquet", f"{site}.parquet"), OBS, [obs_row]
        )
        added_df = observations.merge_new_observations(
            feed, merge.central, merge["patient"].id_map(), store
        )
        results += added_df.select(
            "target_id", "site", "person_id", "concept_id"
        ).collect()
    assert results == [(41, "b", 2, 2), (41, "b", 2, 2), (41, "a", 1, 1)]


def test_empty_feed_returns_no_rows(spark, store, tmp_path):
    (tmp_path / "obs.parquet").mkdir()
    assert_rows_equal(counts.update_intake(FileFeed(spark, str(tmp_path)), store), [])


NUMBERS_TABLE = tables.StreamTable("numbers", "id bigint, batch int", key=["id"])


def upsert_batches(store, batches):
    """Upsert the batches in order and return the number of rows written for each."""
    rows_written = []
    for batch_id, batch_df in enumerate(batches):
        latest = store.latest()
        staged = NUMBERS_TABLE.add(
            batch_df.selectExpr("id", f"{batch_id} AS batch"), latest, store.staging()
        ).dataset
        existing_files = (
            store.files(latest.dataset(NUMBERS_TABLE.name)) if batch_id else []
        )
        rows_written.append(
            store.read_files(
                staged, set(store.files(staged)) - set(existing_files)
            ).count()
        )
        store.publish(store.check([staged]), latest)
    return rows_written


@pytest.mark.parametrize("broadcast_limit", [keys.MAX_BROADCAST_KEYS, 1])
def test_small_batch_shuffles_only_history_matching_its_keys(
    spark, store, capsys, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", broadcast_limit)
    batch_df = spark.sql("SELECT explode(array(5L, 70000L, NULL)) AS id")
    upsert_batches(
        store,
        [spark.range(100_000).union(batch_df.filter("id IS NULL")), spark.range(10)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        matched_df = NUMBERS_TABLE.matching(
            store, store.latest().dataset(NUMBERS_TABLE.name), keys.BatchKeys(batch_df)
        )
        matched_df.explain()
        assert_rows_equal(matched_df, [(5, 1), (70_000, 0), (None, 0)])
    plan = capsys.readouterr().out
    filtered_at_scan = re.search(
        r"BroadcastHashJoin.*LeftSemi.*\n(.*(Project|Filter).*\n)*.*FileScan", plan
    )
    assert bool(filtered_at_scan) == (broadcast_limit > 1)


def test_tiered_compaction_rewrites_older_rows_less_often(spark, store, monkeypatch):
    monkeypatch.setattr(tables, "FOLDERS_PER_TIER", 3)
    assert upsert_batches(store, [spark.range(n, n + 1) for n in range(11)]) == [
        1,
        1,
        1,
        4,
        1,
        1,
        4,
        1,
        1,
        10,
        1,
    ]
    assert_rows_equal(NUMBERS_TABLE.read(store.latest()), [(n, n) for n in range(11)])


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
def test_history_timestamp_filter_is_independent_of_session_time_zone(spark, zone):
    history_df = spark.range(5).selectExpr(
        "TIMESTAMP_NTZ '2024-03-10 02:00:00.000001' + id * INTERVAL 1 HOUR AS start"
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_rows_equal(keys.BatchKeys(history_df).narrow(history_df), history_df)
