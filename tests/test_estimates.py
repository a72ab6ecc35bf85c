"""Approximate counts stay within their documented error bounds."""

import random
from pathlib import Path

import pytest

from sitemerge.audits.estimates import publish_uuid_digest, flag_new_rows_by_digest
from sitemerge.queries import audits
from sitemerge.queries.expected import prepend_shared_ctes
from sitemerge.sources.extracts import Extract
from tests.support import assert_rows_equal, connect_duckdb, make_row, write_extract


@pytest.fixture(params=["tangled_extract", "large_extract"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_query(folder: str, query: str) -> list[tuple]:
    return connect_duckdb(folder).execute(prepend_shared_ctes(query)).fetchall()


def test_estimates_zero_for_side_without_uuids(spark, tmp_path):
    folder = write_extract(
        tmp_path, visit=[make_row("a", 1, uuid="u")], obs=[make_row("central", 1)]
    )
    assert_rows_equal(
        audits.approx_merge_sizing(spark, folder),
        [("visit", 1, 0, 1), ("obs", 0, 0, 0)],
    )
    assert_rows_equal(audits.approx_heavy_patients(spark, folder), [])


def assert_heavy_hitter_charts(spark, folder):
    query = """SELECT (site, person_id), count(*) FROM obs
                   WHERE site <> 'central' AND person_id IS NOT NULL GROUP BY ALL"""
    exact_counts = dict(run_exact_query(folder, query))
    total = sum(exact_counts.values())
    estimates = {
        (site, person): count
        for site, person, count in audits.approx_heavy_patients(spark, folder).collect()
    }
    assert estimates and {
        chart for chart, count in exact_counts.items() if count >= 0.01 * total
    } <= set(estimates)
    for chart, count in estimates.items():
        assert (
            exact_counts[chart] >= 0.005 * total
            and abs(count - exact_counts[chart]) <= 0.005 * total
        )


def test_detects_heavy_hitters_when_chart_count_exceeds_sketch_capacity(
    spark, tmp_path
):
    person_ids = [
        *range(1000, 21_000),
        *([-1, 2, 3] * 300),
        *(list(range(10, 71)) * 149),
    ]
    random.Random(3).shuffle(person_ids)
    assert_heavy_hitter_charts(
        spark,
        write_extract(
            tmp_path,
            obs=[
                make_row("a b", n, person_id=person_id)
                for n, person_id in enumerate(person_ids)
            ],
        ),
    )


def test_stored_digest_is_compact_and_sufficient_to_flag_new_rows(
    spark, large_extract, store, tmp_path
):
    central = Extract(spark, large_extract).central()
    publish_uuid_digest(central, "obs", store)
    ((total_uuid_length, known_uuid),) = run_exact_query(
        large_extract, "SELECT sum(length(uuid)), min(uuid) FROM central_obs"
    )
    assert (
        sum(file.stat().st_size for file in Path(store.root).rglob("*.parquet"))
        < total_uuid_length / 10
    )
    site_extract = Extract(
        spark,
        write_extract(
            tmp_path / "site",
            obs=[make_row("a", 1, uuid=known_uuid), make_row("a", 2, uuid="unseen")],
        ),
    )
    assert_rows_equal(
        flag_new_rows_by_digest(site_extract.sites(), "obs", store),
        [("a", 1, False), ("a", 2, True)],
    )
