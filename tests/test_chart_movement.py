"""Tests that initial chart table merges limit shuffle volume without changing results. All rows are synthetic."""

from random import Random
from uuid import UUID

import pytest

from sitemerge.functions.collation import Collation
from sitemerge.operators import id_sets
from sitemerge.operators.self_links import resolve_self_links
from sitemerge.queries.workspace import create_merge
from tests.support import (
    assert_rows_equal,
    make_row,
    settings,
    measure_shuffle_write,
    write_extract,
)

NUM_ROWS = 3000

PEOPLE = dict.fromkeys(
    ("person", "patient"),
    [make_row(site, row_id, voided=0) for site in "ab" for row_id in (1, 2, 700)],
)


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def make_observation(site: str, obs_id: int, **columns) -> dict:
    rng = Random(obs_id)
    defaults = {
        "person_id": 1,
        "uuid": str(UUID(bytes=rng.randbytes(16))),
        "comments": rng.randbytes(300).hex(),
    }
    return make_row(site, obs_id, **defaults | columns)


@pytest.fixture(scope="module")
def mostly_known(spark, tmp_path_factory):
    """Create a merge that inserts ten observations and relinks one. All others already exist in central."""
    rows = [make_observation("central", obs_id) for obs_id in range(NUM_ROWS)]
    rows += [
        make_observation("a", obs_id, obs_group_id=7 if obs_id == 5 else None)
        for obs_id in range(NUM_ROWS + 10)
    ]
    contacts = [make_row("a", 1, patient_related_to=1, obs_group_id=9, uuid="contact")]
    folder = tmp_path_factory.mktemp("known")
    extract = write_extract(
        folder / "extract", **PEOPLE, obs=rows, patient_contact=contacts
    )
    return create_merge(spark, extract, "known", str(folder / "store"), indexed=["obs"])


def test_full_rows_are_shuffled_only_when_inserted_or_updated(mostly_known):
    merged_df = mostly_known["obs"].merged()
    assert merged_df.count() == NUM_ROWS + 10
    assert_rows_equal(
        merged_df.filter("obs_group_id IS NOT NULL").select("id", "obs_group_id"),
        [(5, 7)],
    )
    assert measure_shuffle_write(merged_df, "Bytes") < 0.1 * measure_shuffle_write(
        mostly_known.central.stored("obs").repartition("uuid"), "Bytes"
    )


def test_id_mapping_shuffles_site_rows_once(mostly_known):
    # The central rows that hold the UUIDs account for the other half of the shuffled records.
    assert measure_shuffle_write(mostly_known["obs"].site_targets()) < 2.1 * NUM_ROWS


def test_existing_rows_skip_patient_id_map_join(mostly_known):
    new_rows_df = mostly_known["obs"].newcomers()
    assert_rows_equal(
        new_rows_df.select("source_id", "person_id"),
        [(obs_id, 1) for obs_id in range(NUM_ROWS, NUM_ROWS + 10)],
    )
    assert measure_shuffle_write(new_rows_df) < 2.1 * NUM_ROWS


def test_small_contact_merge_does_not_shuffle_full_obs_id_map(mostly_known):
    contacts_df = mostly_known["patient_contact"].merged("obs_group_id")
    assert_rows_equal(contacts_df.select("obs_group_id"), [(9,)])
    assert measure_shuffle_write(contacts_df) < 0.1 * NUM_ROWS


def test_self_links_join_only_referenced_id_map_entries(spark):
    parent_expr = "CASE id WHEN 0 THEN 70L WHEN 1 THEN -5L END AS parent"
    id_map_df = spark.range(NUM_ROWS).selectExpr(
        "'a' AS site", "id AS source_id", "-id AS target_id", parent_expr
    )
    resolved_df = resolve_self_links(id_map_df, [["parent"]])
    assert_rows_equal(resolved_df, [(0, "parent", -70), (-1, "parent", None)])
    assert measure_shuffle_write(resolved_df) < 0.1 * NUM_ROWS


@pytest.mark.parametrize(
    "collation, words", [(Collation.EXACT, 1), (Collation.LOOSE, 1000)]
)
def test_indexed_merge_matches_unindexed_with_duplicates_skew_and_full_bitmaps(
    spark, tmp_path, monkeypatch, collation, words
):
    rows = [
        make_observation("central", obs_id, previous_version=3)
        for obs_id in (1, 2, 2, 40, None, None)
    ]
    rows += [
        make_observation("a", n, person_id=n % 4 or None, previous_version=n * 9)
        for n in range(-70, 200)
    ]
    rows += [
        make_observation("b", n, uuid=["blank", "Blank ", None][n % 3], person_id=700)
        for n in range(2 * NUM_ROWS)
    ]
    rows += [
        make_observation("a", 5000),
        make_observation("a", 5001, uuid=None),
    ] * NUM_ROWS + rows[::7]
    extract = write_extract(tmp_path / "extract", **PEOPLE, obs=rows)
    monkeypatch.setattr(id_sets, "MAX_WORDS", words)
    indexed_merge, unindexed_merge = (
        create_merge(
            spark,
            extract,
            "odd",
            str(tmp_path / "store"),
            collation=collation,
            indexed=indexed,
        )["obs"]
        for indexed in (["obs"], [])
    )
    assert_rows_equal(indexed_merge.merged(), unindexed_merge.merged())
    assert_rows_equal(
        indexed_merge.id_map().drop("merged_at"),
        unindexed_merge.id_map().drop("merged_at"),
    )
    assert_rows_equal(indexed_merge.old(), [(1,), (2,), (40,), (None,)])
