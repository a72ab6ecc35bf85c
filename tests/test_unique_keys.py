"""Test that inserts with multiple unique keys match row-by-row insertion on synthetic data."""

import random

import pytest
from pyspark.sql import functions as F

from sitemerge.functions.collation import Collation
from sitemerge.operators import unique_keys
from sitemerge.operators.conflicts import SOURCE_KEY
from sitemerge.operators.frames import union_all
from sitemerge.operators.numbering import allocate_ids
from sitemerge.plans.keyed import skipped_report_name
from sitemerge.plans.merge import Merge
from sitemerge.queries.workspace import create_merge
from sitemerge.runtime.scratch import materialize
from sitemerge.runtime.threads import parallel_map
from sitemerge.sources.extracts import Extract
from sitemerge.sources.published import PublishedCentral
from tests.support import assert_rows_equal, make_row, settings, write_extract

COLUMNS = ("a", "b", "c")
UNIQUE_KEYS = {"first": ["a"], "second": ["b"], "pair": ["c", "a"]}


def reference_sequential_insert(candidates, central_rows, keys):
    def get_key_values(values):
        row = dict(zip(COLUMNS, values))
        return [
            (name, *map(row.get, key))
            for name, key in keys.items()
            if None not in map(row.get, key)
        ]

    owners, last_id = {}, max((row_id for row_id, *_ in central_rows), default=0)
    for row_id, *values in sorted(
        central_rows, key=lambda central_row: -central_row[0]
    ):
        owners |= dict.fromkeys(get_key_values(values), row_id)
    for site, source_id, *values in sorted(
        candidates, key=lambda candidate: candidate[:2]
    ):
        if conflict := next(
            (value for value in get_key_values(values) if value in owners), None
        ):
            yield site, source_id, None, conflict[0], owners[conflict]
        else:
            last_id += 1
            owners |= dict.fromkeys(get_key_values(values), last_id)
            yield site, source_id, last_id, None, None


def run_insert(spark, candidates, central_rows, keys, block_rows):
    central_df = spark.createDataFrame(
        central_rows, "id long, a long, b string, c long"
    ).coalesce(2)
    candidates_df = spark.createDataFrame(
        candidates, "site string, source_id long, a long, b string, c long"
    )
    result = unique_keys.insert_with_unique_keys(
        materialize(candidates_df, "given"),
        materialize(central_df, "given"),
        keys,
        block_rows,
    )
    added_df = allocate_ids(
        result.added().select(*SOURCE_KEY), SOURCE_KEY, central_df.select("id")
    )
    return union_all([added_df, result.skipped(added_df)])


@pytest.fixture
def replayed_blocks(monkeypatch):
    """Record the row count of the largest output partition in each pass."""
    max_partition_sizes = []

    def materialize_spy(df, label):
        if label != "replayed":
            return materialize(df, label)
        materialized_df = materialize(
            df.withColumn("task", F.spark_partition_id()), label
        )
        max_partition_sizes.append(
            max(count for _, count in materialized_df.groupBy("task").count().collect())
        )
        return materialized_df.drop("task")

    monkeypatch.setattr(unique_keys, "materialize", materialize_spy)
    return max_partition_sizes


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_overlapping_key_conflicts_match_sequential_insert(spark, block_rows):
    rng = random.Random(block_rows)

    def random_values():
        a, b, c = (
            None if rng.random() < 0.15 else rng.randrange(cardinality)
            for cardinality in (250, 250, 2)
        )
        return a, b and str(b), c

    candidates = [
        (site, source_id, *random_values())
        for site in ("a", "B", "é")
        for source_id in range(-20, 180)
    ]
    central_rows = [(row_id, *random_values()) for row_id in range(1, 90, 2)] * 2
    keys = dict(reversed(UNIQUE_KEYS.items()))
    assert_rows_equal(
        run_insert(spark, candidates, central_rows, keys, block_rows),
        reference_sequential_insert(candidates, central_rows, keys),
    )


def test_long_conflict_chain_takes_one_pass_per_block(spark, replayed_blocks):
    chain = [("a", i, i // 2, str((i + 1) // 2), None) for i in range(20_000)]
    central_rows = [(7, None, "0", None)]
    expected = list(reference_sequential_insert(chain, central_rows, UNIQUE_KEYS))
    assert [source_id for _, source_id, target_id, *_ in expected if target_id] == list(
        range(1, 20_000, 2)
    )
    assert_rows_equal(
        run_insert(spark, chain, central_rows, UNIQUE_KEYS, block_rows=8000), expected
    )
    assert len(replayed_blocks) <= 4


def test_hot_key_is_not_concentrated_in_one_task(spark, replayed_blocks):
    # The first candidates with the hot key all conflict on their other key, so a much later row is inserted.
    rows = [("a", i, -1 if i % 3 == 2 else i, str(i // 3), None) for i in range(12_000)]
    rows += [("b", i, -1 if i % 3 == 2 else None, None, None) for i in range(12_000)]
    expected = list(reference_sequential_insert(rows, [], UNIQUE_KEYS))
    assert sum(conflict_key == "first" for *_, conflict_key, _ in expected) == 3999
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_rows_equal(
            run_insert(spark, rows, [], UNIQUE_KEYS, block_rows=1000), expected
        )
    assert len(replayed_blocks) <= 3 and max(replayed_blocks) < 1500


def test_keys_are_compared_as_stored_and_skipped_rows_do_not_reserve_uuids(
    spark, tmp_path
):
    people = [make_row("a", 5, voided=0), make_row("b", 5, voided=0)]
    encounters = [
        make_row("central", 10, visit_id=30, form_id=1, creator=9, uuid="old"),
        make_row("a", 1, patient_id=5, visit_id=3, form_id=1, uuid="shared"),
        make_row(
            "a", 2, patient_id=5, visit_id=30, form_id=1, void_reason="Typo", uuid="a2"
        ),
        make_row("b", 1, patient_id=5, creator=1, void_reason="TYPO ", uuid="b1"),
        make_row("b", 2, patient_id=5, uuid="Shared"),
        make_row("b", 3, patient_id=5, uuid="A2"),
    ]
    visits = [make_row("central", 30, uuid="v"), make_row("a", 3, uuid="v")]
    folder = write_extract(
        tmp_path, person=people, patient=people, visit=visits, encounter=encounters * 2
    )
    keys = {
        "encounter": {
            "form": ["visit_id", "form_id"],
            "reason": ["creator", "void_reason"],
        }
    }
    merge = create_merge(
        spark,
        folder,
        "keys",
        None,
        unique_keys=keys,
        collation=Collation.LOOSE,
        indexed=["encounter"],
    )
    version = merge.staging.publish(merge.stage("encounter"))
    assert_rows_equal(
        version.read(skipped_report_name("encounter")).select(
            *SOURCE_KEY, "clash_key", "holder_id", "site_row.uuid"
        ),
        [
            ("a", 1, "form", 10, "shared"),
            ("b", 1, "reason", 11, "b1"),
            ("b", 3, "uuid", 11, "A2"),
        ],
    )
    assert_rows_equal(
        merge["encounter"].table().select("encounter_id", "uuid"),
        [(10, "old"), (11, "a2"), (12, "Shared")],
    )
    id_map_df = merge["encounter"].id_map().select(*SOURCE_KEY, "target_id")
    assert_rows_equal(
        id_map_df, [("a", 1, 12), ("a", 2, 11), ("b", 2, 12), ("b", 3, 11)]
    )


def test_children_of_skipped_row_map_to_oldest_key_owner_across_runs(
    spark, tmp_path, store
):
    def make_appointment(row_id, uuid, number, comments=None, **extra_columns):
        return make_row(
            "a",
            row_id,
            patient_id=1,
            uuid=uuid,
            appointment_number=number,
            comments=comments,
            **extra_columns,
        )

    appointments = [
        make_row("central", 10, uuid="old", comments="taken"),
        make_appointment(1, "first", "N1"),
        # Applying this row's foreign key would make the first appointment reference itself.
        make_appointment(2, "typed again", "N1", related_appointment_id=1),
        make_appointment(3, "on two keys", "N1", "taken"),
        make_appointment(4, None, "N2"),
        make_appointment(5, "same as nameless", "N2"),
        make_appointment(6, "first", "N2"),
        make_row("a", 7, patient_id=99, uuid="no candidate", appointment_number="N1"),
    ]
    people = [make_row("a", 1, voided=0)]
    audits = [make_row("a", n, appointment_id=n, uuid=str(n)) for n in range(1, 8)]
    tables = {
        "person": people,
        "patient": people,
        "patient_appointment": appointments * 2,
        "appointment_audit": audits,
    }
    extract = Extract(spark, write_extract(tmp_path / "extract", **tables))
    entity = "patient_appointment"
    keys = {"number": ["appointment_number"], "comments": ["comments"]}
    options = {
        "unique_keys": {entity: keys},
        "map_skipped": [entity],
        "indexed": [entity],
    }
    expected_id_map = {1: 11, 2: 11, 3: 10, 4: 12, 5: 12, 6: 11}
    for _ in range(2):
        base = store.latest()
        central = PublishedCentral(base, extract.central())
        merge = Merge(
            extract.sites(), central, store.staging(), base=base.datasets, **options
        )
        merge.staging.publish(
            sum(parallel_map(spark, merge.stage, [entity, "appointment_audit"]), [])
        )
        assert_rows_equal(
            merge[entity].id_map().select("source_id", "target_id"),
            expected_id_map.items(),
        )
        assert_rows_equal(
            merge["appointment_audit"]
            .table()
            .selectExpr("int(uuid)", "appointment_id"),
            expected_id_map.items(),
        )
        stored_df = (
            merge[entity]
            .table()
            .select("patient_appointment_id", "related_appointment_id")
        )
        assert_rows_equal(stored_df, [(10, None), (11, None), (12, None)])


@pytest.mark.parametrize("entity", ["users", "visit"])
def test_map_skipped_rejects_accounts_and_entities_without_unique_keys(
    spark, tmp_path, entity
):
    with pytest.raises(ValueError, match="cannot have skipped rows mapped"):
        create_merge(
            spark,
            str(tmp_path),
            "keys",
            None,
            unique_keys={"users": {"a": ["username"]}},
            map_skipped=[entity],
        )


def test_entity_not_keyed_by_uuid_applies_its_own_matching_rule_first(spark, tmp_path):
    names = [make_row("central", 1, person_id=1, uuid="n", given_name="Al")]
    names += [
        make_row("a", n, person_id=4, voided=0, uuid=uuid, given_name="Bo")
        for n, uuid in enumerate("nxy")
    ]
    persons = [
        make_row("central", 1, origin_site="a", person_id2=4),
        make_row("a", 4, voided=0),
    ]
    keys = {"person_name": {"name": ["person_id", "given_name"]}}
    merge = create_merge(
        spark,
        write_extract(tmp_path, person=persons, person_name=names),
        "keys",
        None,
        unique_keys=keys,
    )
    skipped_df = merge.staging.publish(merge.stage("person_name")).read(
        skipped_report_name("person_name")
    )
    assert_rows_equal(skipped_df.drop("site_row"), [("a", 2, "name", 2)])


@pytest.mark.parametrize(
    "keys",
    [
        {"staff": {"key": ["uuid"]}},
        {"visit": {"key": ["colour"]}},
        {"person": {"key": ["uuid"]}},
        {"obs": {"uuid": ["voided"]}},
    ],
)
def test_invalid_unique_keys_are_rejected(spark, tmp_path, keys):
    with pytest.raises(ValueError, match="no entities|cannot have|just that column"):
        create_merge(spark, str(tmp_path), "keys", None, unique_keys=keys)
