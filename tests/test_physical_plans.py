"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from halfstar.operators.effects import CLAMPED, MOVIE_USER
from halfstar.operators.evaluation import CROSS_VALIDATED, fit_folds
from halfstar.operators.splits import cross_validation_folds
from halfstar.plans import loading, profiles, quality
from halfstar.plans.models import fit_history
from halfstar.runtime.materialize import stage
from halfstar.runtime.session import BROADCAST_SETTING
from halfstar.sources.tables import read_catalog, read_model_rows
from tests.support import (
    NO_BROADCAST,
    has_table_broadcast,
    get_physical_plan,
    session_settings,
)

FULL_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "2000"}


def test_user_profile_pushes_down_filters(spark, typical_dir):
    with session_settings(spark, FULL_PLAN_CONF):
        (pushed_filters,) = re.findall(
            r"PushedFilters: \[(.*?)\]",
            get_physical_plan(profiles.profile_user_ratings(spark, typical_dir)),
        )
    assert (
        "EqualTo(user_id,12760)" in pushed_filters
        and "GreaterThanOrEqual(rating,0.5)" in pushed_filters
    )


def test_genre_means_prune_unused_columns(spark, typical_dir):
    with session_settings(spark, FULL_PLAN_CONF):
        read_schemas = " ".join(
            re.findall(
                r"ReadSchema: (.*)",
                get_physical_plan(profiles.profile_genre_means(spark, typical_dir)),
            )
        )
    assert (
        "genres" in read_schemas
        and "title" not in read_schemas
        and "rating_id" not in read_schemas
    )


@pytest.mark.parametrize(
    "job",
    [quality.audit_ratings, quality.dataset_overview, quality.approx_monthly_reach],
)
def test_summaries_scan_ratings_once(spark, typical_dir, job):
    with session_settings(spark, FULL_PLAN_CONF):
        assert get_physical_plan(job(spark, typical_dir)).count("ratings.parquet") == 1


@pytest.mark.parametrize(
    "job", [loading.parsed_ratings, profiles.smooth_trends_by_genres]
)
def test_parsing_and_smoothing_avoid_python_udfs_cross_joins_and_single_partition(
    spark, typical_dir, job
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(job(spark, typical_dir)),
    )


@pytest.mark.parametrize("spec", [MOVIE_USER, CLAMPED])
def test_prediction_scans_one_table_per_term_without_shuffling(
    spark, typical_dir, spec
):
    plan = get_physical_plan(
        fit_history(spark, typical_dir, spec).transform(
            read_model_rows(spark, typical_dir)
        )
    )
    assert plan.count("Scan ") == len(spec.terms) + 1
    assert "hashpartitioning" not in plan


def test_large_fold_models_explode_penalties_only_after_joins(spark, typical_dir):
    folds_df = stage(cross_validation_folds(read_model_rows(spark, typical_dir)))
    fit_context = fit_folds(folds_df, CROSS_VALIDATED, read_catalog(spark, typical_dir))
    with fit_context as (model, _), session_settings(spark, NO_BROADCAST):
        plan = get_physical_plan(model.transform(folds_df, subset=folds_df.fold - 1))
    plan_after_joins, plan_through_last_join = plan.split("SortMergeJoin", 1)
    assert "_penalty" in plan_after_joins and "_penalty" not in plan_through_last_join
    assert not has_table_broadcast(plan)


def test_cross_validation_shuffles_ratings_once_per_large_table(spark):
    key_exprs = (
        "id % 2003 AS user_id",
        "id % 1009 AS movie_id",
        "int(200001 + id % 3) AS month_key",
    )
    ratings_df = spark.range(20_000).selectExpr(
        "id AS rating_id", *key_exprs, "(id % 10 + 1) / 2 AS rating"
    )
    catalog_df = spark.range(1_009).selectExpr(
        "id AS movie_id", "string(id % 4) AS genres", "int(id % 5) AS release_year"
    )
    folds_df = cross_validation_folds(ratings_df)
    with session_settings(
        spark, {BROADCAST_SETTING: "50000", "spark.sql.adaptive.enabled": "false"}
    ):
        with fit_folds(folds_df, CROSS_VALIDATED, catalog_df) as (
            model,
            predictions_df,
        ):
            assert [table.fits_broadcast for table in model.tables.values()] == [
                False,
                False,
                True,
                True,
                True,
            ]
            plan = get_physical_plan(predictions_df)
    # Expect three shuffles, all cached: the ratings by movie, the ratings by user, and the user table.
    assert sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == [
        "movie_id",
        "user_id",
        "user_id",
    ]
    assert "Exchange hashpartitioning" not in plan.split("InMemoryTableScan")[0]
