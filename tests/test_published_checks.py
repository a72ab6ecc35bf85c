"""Test validation of published central tables, whose rows are unique and can be counted within each partition."""

import pytest
from sitemerge.plans.validation import count_chart_rows
from sitemerge.runtime.threads import parallel_map
from sitemerge.schema import ENTITIES
from sitemerge.sources.extracts import Extract
from sitemerge.sources.published import PublishedCentral, stage_table
from sitemerge.sources.store import Store
from tests.support import (
    assert_rows_equal,
    make_row,
    measure_shuffle_write,
    write_extract,
)

NUM_ROWS = 6000
NUM_PATIENTS = 60


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory) -> Extract:
    visits = [
        make_row("central", visit_id, patient_id=visit_id % NUM_PATIENTS)
        for visit_id in range(NUM_ROWS)
    ]
    patients = [
        make_row("central", patient_id) for patient_id in range(2, NUM_PATIENTS)
    ]
    folder = tmp_path_factory.mktemp("extract")
    return Extract(
        spark,
        write_extract(
            folder, visit=[*visits, make_row("a", 1, patient_id=4)], patient=patients
        ),
    )


@pytest.fixture(scope="module")
def central(spark, extract, tmp_path_factory) -> PublishedCentral:
    staging = Store(spark, str(tmp_path_factory.mktemp("store"))).staging()
    tables = parallel_map(
        spark,
        lambda entity: stage_table(staging, entity, extract.central().stored(entity)),
        ENTITIES,
    )
    return PublishedCentral(staging.publish(tables))


def test_validation_shuffles_one_count_per_chart(spark, extract, central):
    person_map_df = spark.range(1).selectExpr(
        "'a' AS site", "4L AS source_id", "id AS target_id"
    )
    counts_df = count_chart_rows(extract.sites(), central, person_map_df, ["visit"])
    assert_rows_equal(
        counts_df.select("site", "owner", "source_visit", "dest_visit"),
        [("a", 4, 1, NUM_ROWS // NUM_PATIENTS)],
    )
    assert measure_shuffle_write(counts_df) < 0.1 * NUM_ROWS
