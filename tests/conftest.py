"""Shared fixtures for the Spark session and raw test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import awkward
from voltlake.lake import Lake
from voltlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Thousands of tiny jobs run faster with the optimizing JIT compiler (C2) disabled.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def make_data_dirs(tmp_path_factory):
    """Return data directories by name: two provided samples, plus edge-case and empty variants."""
    data_root = Path(os.environ["TEST_DATA_DIR"])
    generated_dirs = {
        name: tmp_path_factory.mktemp(name) for name in ("awkward", "empty")
    }
    awkward.write_edge_case_tables(data_root / "sf0.001", generated_dirs["awkward"])
    awkward.write_empty_tables(data_root / "sf0.001", generated_dirs["empty"])
    paths = {
        "tiny": data_root / "sf0.001",
        "sample": data_root / "sf0.01",
        **generated_dirs,
    }
    return {name: str(path) for name, path in paths.items()}


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    return make_data_dirs(tmp_path_factory)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="module")
def running_queries(request, spark, folders):
    """Run a test module's queries concurrently, since small jobs spend most of their time idle."""

    def run_query(query, folder):
        return query(spark.newSession(), folders[folder]).toArrow()

    cases = dict.fromkeys(
        (test.callspec.params["query"], test.callspec.params["folder"])
        for test in request.session.items
        if "result" in test.fixturenames and test.module is request.module
    )
    pool = ThreadPoolExecutor(spark.sparkContext.defaultParallelism)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(query, folder, running_queries):
    """Return the result of running ``query`` on ``folder``, for tests parametrized with both."""
    return running_queries[query, folder].result()
