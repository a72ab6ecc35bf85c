"""Tests for the corpus jobs CLI. All pages are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from sitemerge.llm import cli
from tests.llm.support import table
from tests.support import assert_rows_equal


def test_job_writes_output_and_fails_if_it_already_exists(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    pages = [(1, "http://example.org/es/a"), (2, "http://example.org/it/a")]
    table(spark, pages, "page_id long, url string", parts=1).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    args = ["url_verdicts", str(tmp_path), f"{tmp_path}/verdicts"]
    cli.main(args)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(args)
    assert_rows_equal(
        spark.read.parquet(args[-1])["page_id", "verdict"], [(1, "block"), (2, "allow")]
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) < set(capsys.readouterr().out.split())
