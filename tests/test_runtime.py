"""Tests for materialization statistics, bounded collects and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from halfstar.runtime.materialize import carry_over, collect_bounded, materialize, stage
from halfstar.runtime.session import CHECKPOINT_SETTING, run_together, ensure_shared_dir
from tests.support import session_settings


def test_materialized_size_includes_strings_and_arrays(spark):
    materialized = materialize(
        spark.range(10).selectExpr("repeat('é', 500) AS s", "sequence(1, 100) AS a"),
        top="max(s)",
    )
    assert materialized.rows == 10
    assert materialized.size_bytes >= 10 * (1_000 + 800)
    assert materialized.facts == {"top": "é" * 500}


def test_empty_table_has_zero_rows_and_size(spark):
    materialized = materialize(spark.range(10).where("false"), total="sum(id)")
    assert (materialized.rows, materialized.size_bytes, materialized.facts) == (
        0,
        0,
        {"total": None},
    )


def test_checkpointed_table_supports_repeated_self_joins(spark):
    state_df = spark.range(5, numPartitions=1)
    for _ in range(30):
        state_df = carry_over(state_df.join(state_df, "id")).frame
    assert state_df.count() == 5


def test_previous_checkpoint_is_deleted_after_next_is_written(spark):
    previous = carry_over(spark.range(5))
    files = [Path(uri.removeprefix("file://")) for uri in previous.frame.inputFiles()]
    assert all(map(Path.exists, files))
    assert carry_over(previous.frame, previous).frame.count() == 5 and not any(
        map(Path.exists, files)
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="at most 4 rows"):
        collect_bounded(spark.range(5), 4, "rows")


def test_stage_writes_to_configured_checkpoint_dir(spark, tmp_path):
    ensure_shared_dir(spark)
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {CHECKPOINT_SETTING: str(tmp_path)}):
            files = stage(spark.range(5)).inputFiles()
    assert files and all(str(tmp_path) in uri for uri in files)


def test_cluster_does_not_fall_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        ensure_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_together(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_together(spark, spark.range(3).count, lambda: 1 / 0)
