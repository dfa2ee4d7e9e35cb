"""Shared fixtures for Spark sessions, data directories and job runs."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from basketry.plans import get_all_jobs
from basketry.session import build_session
from basketry.sources.tables import SCHEMAS
from tests.awkward_data import write_edge_case_tables
from tests.support import LARGE_SCALE_SETTINGS, make_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Allow the many test sessions to share generated code.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample tables for all scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Return a directory of sample tables large enough to measure model accuracy."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of synthetic tables with nulls, zeros, ties, duplicates and hot keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Create a session that uses the large-scale code paths on small tables."""
    return make_session(spark, LARGE_SCALE_SETTINGS)


@pytest.fixture(params=["whole groups", "split groups"])
def any_spark(request, spark, splitting_spark):
    """Run a test once with the default plans and once with the skew-handling plans."""
    return spark if request.param == "whole groups" else splitting_spark


@pytest.fixture(scope="session")
def cases(data_root, awkward_dir, tmp_path_factory):
    """Map each test case to its data directory and session settings."""
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
    )
    return {
        "sample": (f"{data_root}/sf0.001", {}),
        "awkward": (awkward_dir, {}),
        "split": (awkward_dir, LARGE_SCALE_SETTINGS),
        "sliced": (f"{data_root}/sf0.01", LARGE_SCALE_SETTINGS),
        "empty": (empty_dir, {}),
    }


def _get_job_and_case(test):
    return test.callspec.params["name"], test.callspec.params["case"]


@pytest.fixture(scope="session", autouse=True)
def job_runs(request, spark, cases):
    """Run the jobs for ``job_result`` in background threads, since small jobs leave cores idle."""

    def run_job(name, case):
        data_dir, settings = cases[case]
        return get_all_jobs()[name](make_session(spark, settings), data_dir).toArrow()

    tests = (
        test for test in request.session.items if "job_result" in test.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {
        run_key: pool.submit(run_job, *run_key)
        for run_key in map(_get_job_and_case, tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def job_result(request, job_runs):
    """Return the job result for the test's ``name`` and ``case`` parameters."""
    return job_runs[_get_job_and_case(request.node)].result()


def pytest_collection_modifyitems(items):
    items.sort(key=lambda test: "job_result" in test.fixturenames)
