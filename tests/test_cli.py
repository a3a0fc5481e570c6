"""Tests that the CLI dispatches jobs and forwards their options."""

import pytest

from halfstar.cli import main
from halfstar.plans.models_sql import PREDICT_CLAMPED
from tests.support import assert_same_rows, run_sql


def test_job_requires_data_dir(capsys):
    with pytest.raises(SystemExit):
        main(["effect_movie"])
    assert "--data-dir" in capsys.readouterr().err


def test_options_are_forwarded_to_job(spark, typical_dir, capsys):
    main(["release_years_preview", "--data-dir", typical_dir, "--rows", "2"], spark)
    assert (
        sum(line.startswith("|") for line in capsys.readouterr().out.splitlines()) == 3
    )


def test_saved_model_can_be_loaded_by_scoring_command(spark, typical_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    predictions_dir = str(tmp_path / "scored")
    requests_path = f"{typical_dir}/probe_ratings.parquet"
    main(
        [
            "fit_and_save_model",
            "--data-dir",
            typical_dir,
            "--output-dir",
            model_dir,
            "--show",
            "0",
        ],
        spark,
    )
    main(
        [
            "score_with_saved_model",
            "--model-dir",
            model_dir,
            "--requests-path",
            requests_path,
            "--save-to",
            predictions_dir,
        ],
        spark,
    )
    expected = run_sql(f"SELECT probe_id, pred FROM ({PREDICT_CLAMPED})", typical_dir)
    assert_same_rows(
        spark.read.parquet(predictions_dir).select("probe_id", "pred"), expected
    )
