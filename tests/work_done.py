"""Helpers for measuring Spark shuffle metrics and generating synthetic ratings with many rows per user and movie."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tests.support import NO_BROADCAST

N_RATINGS = 20_000


@dataclass(frozen=True)
class ActionMetrics:
    """An action's result, its total shuffle records written, and the highest per-stage mean of shuffle records read per task.

    ``total`` sums any other metric across the action's stages, given its Spark metric name.
    """

    result: Any
    shuffled: int
    per_task: float
    total: Callable[[str], int]


def measure_action(spark: SparkSession, action: Callable[[], Any]) -> ActionMetrics:
    """Run an action and aggregate its stage metrics."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    records_per_task = max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages
    )

    def sum_metric(metric: str) -> int:
        return sum(getattr(stage, metric)() for stage in stages)

    return ActionMetrics(
        result, sum_metric("shuffleWriteRecords"), records_per_task, sum_metric
    )


def large_table_session(spark: SparkSession, task_rows: int = 6_000) -> SparkSession:
    """Create a session that forces small tables through the large-table code paths."""
    session = spark.newSession()
    for name, value in (
        NO_BROADCAST | {"spark.halfstar.taskRows": str(task_rows)}
    ).items():
        session.conf.set(name, value)
    return session


def dense_ratings(spark: SparkSession, busy_user: bool = False) -> DataFrame:
    """Generate synthetic ratings of 41 movies by 499 users. ``busy_user`` adds skew by assigning half to one user."""
    return spark.range(N_RATINGS, numPartitions=2).selectExpr(
        "id AS rating_id",
        f"if({busy_user} AND id % 2 = 0, 7, id % 499) AS user_id",
        "id % 41 AS movie_id",
        "(1 + id % 499 % 2 * (id % 41 % 5) + pmod(hash(id), 6)) / 2 AS rating",
        "int(200001 + id % 7) AS month_key",
    )


def dense_catalog(spark: SparkSession) -> DataFrame:
    """Generate synthetic genres and release years for all but three of the movies in ``dense_ratings``."""
    return spark.range(38).selectExpr(
        "id AS movie_id", "string(id % 4) AS genres", "int(id % 3) AS release_year"
    )
