"""Tests that joins and row numbering return correct results while spreading hot keys across partitions."""

import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, spark_partition_id

from halfstar.operators.joins import (
    HotKeyDetector,
    RepeatedLookups,
    lookup,
    null_safe_anti_join,
)
from halfstar.operators.ranking import (
    with_shuffled_row_number,
    with_sorted_row_number,
    top_k_per_group,
    with_row_id,
)
from halfstar.runtime.materialize import materialize
from halfstar.runtime.session import BROADCAST_SETTING
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    has_table_broadcast,
    get_physical_plan,
    session_settings,
    table,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates with key 7 and a third have a null key."""
    return spark.range(60_000, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


@pytest.fixture(scope="module")
def labels(spark):
    return materialize(
        spark.range(-1, 30_000).selectExpr("nullif(id, -1) AS key", "id AS label")
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_broadcast_lookup(spark, skewed, labels, how, null_safe):
    broadcast_result = lookup(skewed, labels, "key", how, null_safe=null_safe).toArrow()
    with session_settings(spark, NO_BROADCAST):
        assert_same_rows(
            lookup(skewed, labels, "key", how, null_safe=null_safe), broadcast_result
        )
    n_matches = 30_000 + 20_000 * null_safe
    assert broadcast_result.num_rows == {
        "left": 60_000,
        "left_anti": 60_000 - n_matches,
    }.get(how, n_matches)


@pytest.mark.parametrize("counted", [False, True])
def test_lookup_spreads_hot_keys_across_partitions(spark, skewed, labels, counted):
    detector = HotKeyDetector(skewed)
    if counted:
        detector.use_counts("key", skewed.groupBy("key").count(), "count")
    settings = {
        **NO_BROADCAST,
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        by_partition = lookup(skewed, labels, "key", hot=detector).groupBy(
            spark_partition_id()
        )
        partition_sizes = by_partition.agg(count("*"), F.max("label")).collect()
    assert max(size for _, size, _ in partition_sizes) < 60_000 / 5


def test_all_hot_keys_are_salted_regardless_of_count(spark):
    keys_df = spark.range(1_600).toDF("key")
    detector = HotKeyDetector(keys_df)
    detector.use_counts("key", keys_df.coalesce(1), "if(key < 1500, 1000000, 1)")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        assert detector.any(["key"])
    salt_counts = dict(
        detector.copied(keys_df, ["key"]).groupBy("key").count().collect()
    )
    assert salt_counts == {key: 107 if key < 1_500 else 1 for key in range(1_600)}


def test_repeated_lookup_shuffles_only_lookup_table(spark, skewed, labels):
    with session_settings(spark, NO_BROADCAST), RepeatedLookups(skewed) as lookups:
        joined_df = lookups.lookup(labels, "key")
        plan_above_cache, _ = get_physical_plan(joined_df).split("InMemoryTableScan", 1)
        assert (
            "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache
        )
        assert_same_rows(joined_df, skewed.join(labels.frame, "key"))


def test_hot_key_matches_across_int_and_long_types(spark, skewed, labels):
    with session_settings(spark, NO_BROADCAST):
        assert (
            lookup(skewed.selectExpr("int(key) AS key"), labels, "key", "inner").count()
            == 30_000
        )


def test_only_tables_within_threshold_are_broadcast(spark, skewed, labels):
    for threshold, expected in (
        (labels.size_bytes, True),
        (labels.size_bytes - 1, False),
    ):
        with session_settings(spark, {BROADCAST_SETTING: str(threshold)}):
            plan = get_physical_plan(lookup(skewed, labels, "key"))
            assert (
                has_table_broadcast(plan) == expected
                and ("SortMergeJoin" in plan) != expected
            )


def test_anti_join_keeps_duplicates_and_matches_null_and_nan(spark):
    schema = "a long, b double"
    left_df = table(
        spark, [(1, 1.0), (1, 1.0), (None, 2.0), (3, float("nan")), (4, -0.0)], schema
    )
    right_df = table(
        spark, [(None, 2.0), (3, float("nan")), (3, float("nan")), (4, 0.0)], schema
    )
    assert null_safe_anti_join(left_df, right_df).collect() == [(1, 1.0), (1, 1.0)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_shuffled_row_numbers_follow_hash_order_regardless_of_partitioning(
    spark, partitions
):
    numbered_df = with_shuffled_row_number(
        spark.range(-5, 3_000, numPartitions=partitions),
        "id",
        "position",
        seed=3,
        tag="t",
    )
    expected = sorted(
        range(-5, 3_000), key=lambda key: hashlib.md5(f"3:t:{key}".encode()).hexdigest()
    )
    assert dict(numbered_df.collect()) == {
        key: position for position, key in enumerate(expected, start=1)
    }
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_sorted_row_numbers_handle_many_ties_in_first_sort_column(spark):
    df = spark.range(2_000).selectExpr("id", "int(id % 10 = 0) AS score")
    numbered_df = with_sorted_row_number(df, [desc("score"), "id"], "position").select(
        "id", "position"
    )
    expected = sorted(range(2_000), key=lambda key: (key % 10 != 0, key))
    assert dict(numbered_df.collect()) == {
        key: position for position, key in enumerate(expected, start=1)
    }


def test_row_ids_are_unique_across_duplicates_and_independent_of_row_order(skewed):
    numbered = with_row_id(skewed, "id").toArrow()
    assert sorted(numbered["id"].to_pylist()) == list(range(1, 60_001))
    assert_same_rows(with_row_id(skewed.repartition(5), "id"), numbered)


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(
        top_k_per_group(
            skewed.withColumn("score", F.hash("key")), ["key"], ["score"], 3
        )
    )
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
