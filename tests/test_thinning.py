"""Tests that large tables are prefiltered at the scan without dropping any matching rows."""

import math
from itertools import product

import pytest
from halfstar.operators.joins import prune_lookup_table, null_safe_anti_join
from halfstar.operators.thinning import (
    BloomFilter,
    build_range_predicate,
    prefilter_by_keys,
)
from halfstar.plans import updates, updates_sql
from halfstar.runtime.materialize import materialize
from halfstar.runtime.session import BROADCAST_SETTING
from tests.made_up_data import LARGEST, SMALLEST
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    count_scanned_rows,
    run_sql,
    session_settings,
    table,
)


def make_user_movie_pairs(spark, count):
    return spark.range(count).selectExpr(
        "id % 1000 AS user_id", "id div 1000 AS movie_id"
    )


@pytest.mark.parametrize(
    ("limit", "share_of_strangers"), [(1 << 20, 0), (30_000, 0.0005), (6_000, 0.04)]
)
def test_prefilter_keeps_matches_and_bounds_false_positive_rate_as_history_grows(
    spark, limit, share_of_strangers
):
    with session_settings(spark, {BROADCAST_SETTING: str(limit)}):
        for size in (40_000, 400_000):
            filtered = prefilter_by_keys(
                make_user_movie_pairs(spark, size),
                make_user_movie_pairs(spark, 4_000),
                ["user_id", "movie_id"],
            )
            assert "hashpartitioning(user_id" not in get_physical_plan(filtered) and (
                "bit_or" in get_physical_plan(filtered)
            ) == (limit < 96_000)
            assert (
                filtered.where("movie_id < 4").count() == 4_000
                and filtered.count() <= 4_000 + share_of_strangers * size
            )


@pytest.mark.parametrize("ordered_by", ["user_id", "ts"])
def test_small_batch_scan_stays_bounded_as_sorted_history_grows_tenfold(
    spark, tmp_path, ordered_by
):
    keys = ["user_id", "movie_id", "ts"]
    columns = [
        (
            f"id AS {key}"
            if key == ordered_by
            else f"pmod(xxhash64(id, '{key}'), 9999) AS {key}"
        )
        for key in keys
    ]
    new_rows = [(None, 5, None), (7, 7, 7)]
    for n_files in (4, 40):
        spark.range(0, 5_000 * n_files, 1, n_files).selectExpr(*columns).write.parquet(
            f"{tmp_path}/{n_files}"
        )
        history = spark.read.parquet(f"{tmp_path}/{n_files}")
        duplicates = table(
            spark, zip([*range(100, 400), 15_000]), "id long"
        ).selectExpr(*columns)
        batch = duplicates.union(
            table(spark, new_rows, "user_id long, movie_id long, ts long")
        )
        assert count_scanned_rows(prefilter_by_keys(history, batch, keys)) <= 10_000
        assert set(null_safe_anti_join(batch, history).collect()) == set(new_rows)


def test_bloom_filter_splits_rows_without_false_negatives(spark):
    bloom = BloomFilter(spark.range(0, 9_000, 9), "xxhash64(id)", 1_000, 2_000)
    df = spark.range(9_000)
    positives, negatives = (
        [row.id for row in apply_filter(df).collect()]
        for apply_filter in (bloom.admitted, bloom.refused)
    )
    assert (
        sorted(positives + negatives) == list(range(9_000))
        and all(n % 9 for n in negatives)
        and len(positives) < 1_200
    )


@pytest.mark.parametrize(
    "user", ["user_id", "if(user_id < 600, 7, user_id)", "string(user_id)"]
)
def test_prefilter_uses_slices_when_keys_exceed_bloom_filter_capacity(spark, user):
    columns = f"{user} AS user_id", "movie_id * 1000 + user_id AS movie_id"
    history, batch = (
        make_user_movie_pairs(spark, size).selectExpr(*columns)
        for size in (400_000, 4_000)
    )
    with session_settings(spark, {BROADCAST_SETTING: "2500"}):
        filtered = prefilter_by_keys(history, batch, history.columns)
        assert (
            prefilter_by_keys(history, batch, history.columns, max_slices=1) is history
        )
    assert (
        filtered.dtypes == history.dtypes
        and filtered.where("movie_id < 4000").count() == 4_000
    )
    assert filtered.count() <= 4_000 + 0.002 * 400_000


def test_sliced_prefilter_keeps_null_and_extreme_keys_without_duplicating_rows(spark):
    values = list(product([None, SMALLEST, 0, LARGEST], range(60)))
    history, batch = (
        table(spark, rows, "id long, n long") for rows in (values * 2, values[::2])
    )
    with session_settings(spark, {BROADCAST_SETTING: "100"}):
        filtered_rows = (
            prefilter_by_keys(history, batch, ["id", "n"]).where("n % 2 = 0").collect()
        )
    assert sorted(repr(tuple(row)) for row in filtered_rows) == sorted(
        map(repr, values[::2] * 2)
    )


def test_sliced_prefilter_scans_sorted_table_about_once(spark, tmp_path, monkeypatch):
    spark.range(0, 400_000, 1, 40).selectExpr(
        "id div 10 AS user_id", "id AS movie_id"
    ).write.parquet(f"{tmp_path}/t")
    history = spark.read.parquet(f"{tmp_path}/t")
    scan_counts = []
    batch = materialize(history.where("movie_id % 100 = 0")).frame
    original_checkpoint = type(history).checkpoint

    def checkpoint_spy(df):
        scan_counts.append(count_scanned_rows(df) if "movie_id" in df.columns else 0)
        return original_checkpoint(df)

    monkeypatch.setattr(type(history), "checkpoint", checkpoint_spy)
    with session_settings(spark, {BROADCAST_SETTING: "2500"}):
        prefilter_by_keys(history, batch, history.columns)
    assert sum(map(bool, scan_counts)) == 5 and 400_000 <= sum(scan_counts) <= 480_000


def test_lookup_table_is_pruned_when_batch_keys_exceed_broadcast_limit(spark):
    effects = materialize(
        spark.range(200_000).selectExpr("id AS user_id", "id / 7 AS effect")
    )
    with session_settings(spark, {BROADCAST_SETTING: "12000"}):
        pruned = prune_lookup_table(
            spark.range(0, 200_000, 50).toDF("user_id"), effects, "user_id"
        )
    assert (
        pruned.frame.where("user_id % 50 = 0 AND effect = user_id / 7").count() == 4_000
        and pruned.rows < 4_400
    )


@pytest.mark.parametrize("limit", [1 << 20, 1_000, 100, 0])
def test_anti_join_matches_nulls_nans_signed_zeros_and_mixed_types_at_any_broadcast_limit(
    spark, limit
):
    values = list(
        product([None, 0, 7], [None, math.nan, 0.0, 2.5], [None, "", "a"], range(5))
    )
    left_df = table(spark, values * 2, "id int, value float, name string, n int")
    matching_rows = [
        (key, None if value is None else value or -0.0, name, n)
        for key, value, name, n in values[::2]
    ]
    right_df = table(
        spark,
        matching_rows + [(8, 1.0, "b", 0)] * 50,
        "id long, value double, name string, n long",
    )
    with session_settings(spark, {BROADCAST_SETTING: str(limit)}):
        unmatched_rows = null_safe_anti_join(left_df, right_df).collect()
    assert sorted(repr(tuple(row)) for row in unmatched_rows) == sorted(
        map(repr, values[1::2] * 2)
    )


@pytest.mark.parametrize(
    "keys", [[], [None], [SMALLEST, LARGEST, None, 0], [1, 2, 3, 50, 52, 90, 400, 401]]
)
def test_range_predicate_covers_keys_and_excludes_widest_gaps(spark, keys):
    predicate = build_range_predicate(
        materialize(table(spark, zip(keys), "id long")), max_ranges=3
    )
    candidates = table(spark, zip([*keys, 20, 200]), "id long")
    assert [row.id for row in candidates.where(predicate).collect()] == keys


@pytest.mark.parametrize(
    "job", [updates.stream_score_ratings, updates.stream_daily_rmse]
)
def test_streaming_scores_match_sql_when_model_exceeds_broadcast_limit(
    spark, typical_dir, job
):
    with session_settings(spark, {BROADCAST_SETTING: "20000"}):
        assert_same_rows(
            job(spark, typical_dir),
            run_sql(getattr(updates_sql, job.__name__.upper()), typical_dir),
        )
