"""Tests for the change feed and person deduplication, using hand-built versions."""

import math

from sitemerge.operators.layout import align_to_schema
from sitemerge.plans.changes import publish_changes_between
from sitemerge.runtime.threads import parallel_map
from sitemerge.schema import TABLE_BY_ENTITY
from sitemerge.sources.extracts import Extract
from sitemerge.sources.published import stage_table
from sitemerge.sources.store import Store
from tests.support import assert_rows_equal, make_row, write_extract


def central(row_id, **columns):
    return make_row("central", row_id, **columns)


def publish(store, folder, **entities):
    central_db = Extract(store.spark, write_extract(folder, **entities)).central()
    staging = store.staging()

    def stage_entity(entity):
        df = align_to_schema(central_db.stored(entity), TABLE_BY_ENTITY[entity])
        return stage_table(
            staging,
            entity,
            df.selectExpr("*", "string(NULL) source_site", "bigint(NULL) source_id"),
        )

    return staging.publish(parallel_map(store.spark, stage_entity, entities))


def test_change_feed_compares_only_entity_columns(spark, store, tmp_path):
    old_version = publish(
        store,
        tmp_path / "older",
        users=[
            central(1, roles=["b", "a", "a", None]),
            central(2),
            central(3, roles=["a"], username="x"),
            central(4),
        ],
        obs=[
            central(1, value_numeric=math.nan),
            central(2, value_text="", comments="A"),
        ],
        clinical_order=[
            central(1, drug_order={"dose": 1.0}),
            central(2),
            central(3, drug_order={"dose": math.nan}),
        ],
    )
    new_version = publish(
        store,
        tmp_path / "newer",
        users=[
            central(1, roles=["a", "b"]),
            central(2, roles=[], name="a provider's column"),
            central(3, email="x"),
        ],
        obs=[central(1, value_numeric=math.nan), central(2, comments="a")],
        clinical_order=[
            central(n, drug_order={"dose": dose})
            for n, dose in ((1, 2.0), (2, None), (3, math.nan))
        ],
        visit=[central(7)],
    )
    assert_rows_equal(
        publish_changes_between(
            old_version, new_version, Store(spark, str(tmp_path / "feed"))
        ),
        [
            ("users", 3, "updated", "email,roles,username"),
            ("users", 4, "deleted", None),
            ("obs", 2, "updated", "comments,value_text"),
            ("clinical_order", 1, "updated", "drug_order"),
            ("clinical_order", 2, "updated", "drug_order"),
            ("visit", 7, "inserted", None),
        ],
    )
    assert_rows_equal(
        publish_changes_between(
            new_version, new_version, Store(spark, str(tmp_path / "feed"))
        ),
        [],
    )
    assert store.version_numbers() == [1, 2]
