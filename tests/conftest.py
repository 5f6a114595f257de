import os

import pytest

from avaluo.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import TINY_MODELS, JobRuns


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "avaluo tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Mexico_City",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.buffer.pageSize": "1m",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "6g",
            # Disable the optimizing JIT compiler: it isn't worth the cost for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def small(spark, small_dir, tmp_path_factory):
    """Provide job runs on 10,000 training listings, enough to train the models."""
    with JobRuns(spark, small_dir, tmp_path_factory.mktemp("small-runs")) as job_runs:
        yield job_runs


@pytest.fixture(scope="session")
def odd(spark, odd_dir, tmp_path_factory):
    """Provide job runs on the edge-case tables."""
    with JobRuns(
        spark, odd_dir, tmp_path_factory.mktemp("odd-runs"), size=TINY_MODELS
    ) as job_runs:
        yield job_runs


@pytest.fixture(params=["small", "odd"])
def runs(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module", autouse=True)
def _start_jobs_early(request):
    """Start the jobs needed by a module's selected tests up front, so they run concurrently."""
    for item in request.session.items:
        if getattr(item, "module", None) is not request.module:
            continue
        parameters = item.callspec.params if hasattr(item, "callspec") else {}
        marked_jobs = [
            job for mark in item.iter_markers("jobs") for job in mark.args[0]
        ]
        fixture_names = {parameters.get("runs"), *item.fixturenames} & {"small", "odd"}
        for name in fixture_names:
            for job in filter(None, [parameters.get("job"), *marked_jobs]):
                request.getfixturevalue(name).start(job)


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "jobs(list): the jobs whose results the test reads"
    )
