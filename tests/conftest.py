import os
from pathlib import Path

import pytest

from sitemerge.runtime.session import build_session
from sitemerge.sources.store import Store

SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "4g",
    # The tests run thousands of tiny jobs, so large memory pages, verbose query plans and the
    # optimizing JIT compiler are not worth their overhead.
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Results must not depend on the session time zone, so test with one that has daylight saving time.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark():
    # Retry failed tasks, as on a cluster.
    session = build_session("local[*,2]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_extract() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_extract() -> str:
    return get_sample_dir("sf0.1")
