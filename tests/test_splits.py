"""Tests for stratification, exact-size sampling, coverage repair and fold assignment."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from halfstar.operators.ranking import shuffle_key
from halfstar.operators.sampling import Strata, compute_quartile_strata
from halfstar.operators.splits import (
    SplitError,
    SplitSettings,
    assign_folds,
    check_coverage,
    check_partition,
    holdout,
    repair_coverage,
    stratified_sample,
    unpack_holdout,
)
from halfstar.plans.splitting import holdout_by_numeric_target, split_nested
from halfstar.sources.store import Store
from halfstar.sources.tables import read_valid_ratings
from tests.support import assert_same_rows, get_physical_plan, table


@given(
    st.lists(
        st.integers(1, 10).map(lambda half_stars: half_stars / 2),
        min_size=1,
        max_size=60,
    )
)
def test_strata_are_right_closed_bins_between_distinct_quartiles(ratings):
    strata = Strata.from_counts("rating", Counter(ratings))
    edges = np.unique(np.quantile(ratings, [0, 0.25, 0.5, 0.75, 1]))
    expected = (
        pd.cut(ratings, edges, include_lowest=True).value_counts().tolist()
        if len(edges) > 1
        else [len(ratings)]
    )
    assert strata.cuts == tuple(edges[1:-1])
    assert list(strata.sizes) == expected


@pytest.mark.parametrize(
    ("size", "fraction", "drawn"),
    [(1, 0.1, 1), (30, 0.1, 3), (100, 0.07, 7), (9, 1.0, 9)],
)
def test_stratified_sample_has_exact_requested_size(spark, size, fraction, drawn):
    df = spark.range(size).selectExpr("id AS rating_id", "3.0D AS rating")
    assert (
        stratified_sample(df, SplitSettings(fraction=fraction))
        .where("drawn AND stratum = 1")
        .count()
        == drawn
    )


@pytest.mark.parametrize("kept", ["key > 'c'", "key < '08'"])
def test_stratified_sample_is_exact_with_skewed_keys(spark, kept):
    df = spark.range(20_000).selectExpr("id AS rating_id", "3.0D AS rating")
    df = df.withColumn("key", shuffle_key("rating_id", 1, "holdout")).where(kept)
    sample = stratified_sample(df).toPandas().sort_values("key")
    quota = math.ceil(len(sample) / 10)
    assert sample.drawn.tolist() == [True] * quota + [False] * (len(sample) - quota)


def test_continuous_target_is_binned_at_exact_quartiles(spark):
    df = spark.range(200_000).selectExpr(
        "id AS rating_id", "pow(id - 70000.5, 3) / 7 AS rating"
    )
    strata = compute_quartile_strata(df)
    assert strata.cuts == pytest.approx(
        np.quantile(df.toPandas().rating, [0.25, 0.5, 0.75]), rel=1e-14
    )
    assert (
        strata.sizes == (50_000,) * 4
        and stratified_sample(df).where("drawn").count() == 20_000
    )


@pytest.mark.parametrize(
    ("values", "strata"),
    [
        ([2**63 - 8 + offset for offset in range(8)], [1, 1, 2, 2, 3, 3, 4, 4]),
        ([-(2**63), -(2**63) + 1, 0, 2**63 - 2, 2**63 - 1], [1, 1, 2, 3, 4]),
        ([5, 6], [1, 4]),
        ([7, 7, 7], [1, 1, 1]),
    ],
)
def test_integer_target_is_binned_exactly_without_renumbering_empty_strata(
    spark, values, strata
):
    df = table(spark, enumerate(values), "rating_id long, ts long")
    assert [
        row.stratum
        for row in sorted(stratified_sample(df, SplitSettings(target="ts")).collect())
    ] == strata


def test_rejects_non_numeric_target(spark):
    with pytest.raises(ValueError, match="not numeric"):
        compute_quartile_strata(table(spark, [("4",)], "rating string"))


def test_holdout_by_numeric_target_writes_one_table_per_split(
    spark, typical_dir, store
):
    split = holdout_by_numeric_target(
        spark, typical_dir, store.folder.path, "movie_id", 0.25, seed=3
    ).toPandas()
    assert all(
        group.drawn.sum() == (len(group) + 3) // 4
        for _, group in split.groupby("stratum")
    )
    assert split.groupby("movie_id").stratum.nunique().max() == 1
    for name in ("dev", "validation"):
        assert sorted(store.read(name).toPandas().rating_id) == sorted(
            split.rating_id[split.split == name]
        )


def test_stratified_sample_plan_has_no_shuffle(spark, typical_dir):
    assert "Exchange" not in get_physical_plan(
        stratified_sample(read_valid_ratings(spark, typical_dir))
    )


def test_rejects_null_target(spark):
    with pytest.raises(ValueError, match="missing"):
        compute_quartile_strata(table(spark, [(1.0,), (None,)], "rating double"))


def test_holdout_is_independent_of_row_order_and_column_names(spark, typical_dir):
    ratings = read_valid_ratings(spark, typical_dir)
    renamed = (
        ratings.orderBy("ts")
        .repartition(5)
        .toDF("key", "reader", "book", "stars", "ts")
    )
    split = holdout(
        renamed, SplitSettings(id_column="key", target="stars", keys=("reader", "book"))
    )
    expected = holdout(ratings)
    assert_same_rows(split.toDF(*expected.columns), expected)
    check_coverage(*unpack_holdout(expected))


def test_rows_moved_back_to_training_do_not_cover_other_candidates(spark):
    unsampled_rows = [(1, 1, 10, False), (2, 2, 20, False)]
    sampled_rows = [
        (3, 1, 20, True),
        (4, 3, 10, True),
        (5, 3, 20, True),
        (6, 1, 30, True),
    ]
    candidates = table(
        spark,
        unsampled_rows + sampled_rows,
        "id long, user_id long, movie_id long, drawn boolean",
    )
    repaired = repair_coverage(
        candidates, {"held_out": "drawn"}, ["user_id", "movie_id"]
    )
    assert {row.id: row.held_out for row in repaired.collect()} == {
        key: key == 3 for key, *_ in sampled_rows
    }


def test_remainder_rows_are_assigned_to_first_folds(spark):
    fold_counts = (
        assign_folds(spark.range(23).toDF("rating_id")).groupBy("fold").count()
    )
    assert dict(fold_counts.collect()) == {
        fold: 3 if fold <= 3 else 2 for fold in range(1, 11)
    }


def test_partition_and_coverage_checks_reject_invalid_splits(spark):
    df = spark.range(6).selectExpr(
        "id AS rating_id", "id % 2 AS user_id", "id div 2 AS movie_id"
    )
    train = df.where("rating_id < 4")
    test = df.where("rating_id >= 4")
    check_partition(df, [train, test])
    for splits in ([train], [df, test]):
        with pytest.raises(SplitError, match="2 rows"):
            check_partition(df, splits)
    with pytest.raises(SplitError, match="1 held-out"):
        check_coverage(train, test)


def test_split_nested_writes_one_table_per_split(spark, typical_dir, tmp_path):
    sizes = dict(
        split_nested(spark, typical_dir, str(tmp_path))
        .groupBy("split")
        .count()
        .collect()
    )
    assert sizes == {
        name: Store(spark, str(tmp_path)).read(name).count()
        for name in ("train", "test", "validation")
    }
    assert sizes["train"] / sum(sizes.values()) == pytest.approx(0.81, abs=0.02)
