"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from halfstar.runtime.session import build_session
from halfstar.sources.store import Store
from tests.made_up_data import write_edge_case_tables, write_empty_tables
from tests.support import NO_BROADCAST, JobRun, Outcome, get_dataset_dir

MAX_CONCURRENT_JOBS = 8


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny stages, all too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use one with a large UTC offset.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def typical_dir() -> str:
    return get_dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def finished_runs(request, spark, tmp_path_factory) -> dict[JobRun, Future]:
    """Run all jobs that the selected tests request via ``parametrize_jobs``, concurrently to save time."""
    data_dirs = {
        dataset: request.getfixturevalue(f"{dataset}_dir")
        for dataset in ("typical", "awkward", "empty")
    }
    # Disable broadcasts for the edge-case tables so that every join uses the same strategy as on large tables.
    no_broadcast_session = spark.newSession()
    for name, value in NO_BROADCAST.items():
        no_broadcast_session.conf.set(name, value)

    def run_job(job_run: JobRun, output_dir: str) -> Outcome:
        options = dict(job_run.options)
        if "output_dir" in inspect.signature(job_run.job).parameters:
            options["output_dir"] = output_dir
        result = job_run.job(
            no_broadcast_session if job_run.data == "awkward" else spark,
            data_dirs[job_run.data],
            **options,
        )
        return Outcome(
            job_run.job.__name__,
            data_dirs[job_run.data],
            Store(spark, output_dir),
            result.toArrow(),
        )

    tests = [item for item in request.session.items if "outcome" in item.fixturenames]
    job_runs = dict.fromkeys(test.callspec.params["outcome"] for test in tests)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {
            job_run: pool.submit(
                run_job, job_run, str(tmp_path_factory.mktemp("output"))
            )
            for job_run in job_runs
        }


@pytest.fixture
def outcome(request, finished_runs) -> Outcome:
    return finished_runs[request.param].result()


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "output"))
