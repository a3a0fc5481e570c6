"""Shared test helpers."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from halfstar.runtime.materialize import create_parameter_table
from halfstar.sources.store import Store
from halfstar.sources.tables import SCHEMAS

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@dataclass(frozen=True)
class JobRun:
    """A job, its options and its input dataset (``typical``, ``awkward`` or ``empty``)."""

    job: Callable[..., DataFrame]
    data: str
    options: tuple[tuple[str, object], ...]


@dataclass(frozen=True)
class Outcome:
    """The input directory, table store and output of a job run."""

    job_name: str
    data_dir: str
    store: Store
    table: pa.Table

    @property
    def rows(self) -> list[Row]:
        return [Row(**row) for row in self.table.to_pylist()]


def parametrize_jobs(
    *jobs: Callable[..., DataFrame],
    on: Iterable[str] = ("typical", "awkward"),
    **options: object,
):
    """Parametrize a test over each job and dataset through the ``outcome`` fixture."""
    runs = [
        JobRun(job, dataset, tuple(options.items())) for dataset in on for job in jobs
    ]
    return pytest.mark.parametrize(
        "outcome", runs, indirect=True, ids=lambda run: f"{run.data}-{run.job.__name__}"
    )


def get_dataset_dir(name: str) -> str:
    """Return the directory of a shared test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def table(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    """Create a DataFrame from literal rows."""
    return create_parameter_table(spark, rows, schema)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Run a small query and sum a metric over the plan nodes whose names start with ``node_prefix``."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        query = df.select("*")
        query.collect()
    nodes = [query._jdf.queryExecution().executedPlan()]
    total = 0
    for node in nodes:
        nodes.extend(
            node.children().apply(index) for index in range(node.children().size())
        )
        total += (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
    return total


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows a query reads from Parquet files, excluding skipped row groups and pages."""
    return sum_plan_metric(df, "Scan parquet", "numOutputRows")


def has_table_broadcast(plan: str) -> bool:
    """Return whether a plan has a broadcast join, ignoring hot-key lists, which are bounded by the partition count."""
    return any(
        "Broadcast" in line and "Join" in line and "[_digest#" not in line
        for line in plan.splitlines()
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def read_valid_pandas(data_dir: str, table_name: str = "ratings") -> pd.DataFrame:
    """Read a ratings table into pandas, keeping only rows with no nulls and a valid rating."""
    valid_predicate = (
        "COLUMNS(*) IS NOT NULL AND rating * 2 IN (SELECT * FROM range(1, 11))"
    )
    return run_sql(
        f"SELECT * FROM {table_name} WHERE {valid_predicate}", data_dir
    ).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
