"""Tests that each job with a reference SQL query matches it on typical, edge-case and empty datasets."""

import importlib

from halfstar.cli import TABLE_JOB_MODULES, discover_jobs
from tests.support import parametrize_jobs, assert_same_rows, run_sql

JOBS = discover_jobs(*TABLE_JOB_MODULES)
SQL_BY_JOB = {
    name: getattr(importlib.import_module(f"{job.__module__}_sql"), name.upper(), None)
    for name, job in JOBS.items()
}


@parametrize_jobs(
    *[job for name, job in JOBS.items() if SQL_BY_JOB[name]],
    on=["typical", "awkward", "empty"],
)
def test_job_matches_reference_sql(outcome):
    assert_same_rows(
        outcome.table,
        run_sql(SQL_BY_JOB[outcome.job_name], outcome.data_dir),
        tolerance=1e-8,
    )
