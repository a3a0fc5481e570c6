"""Tests that prefix sums are exact regardless of how a group is bucketed and range-partitioned."""

import pytest
from pyspark.sql.functions import col, expr

from halfstar.llm.running import with_prefix_sum
from tests.support import session_settings, table

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("stretch", ["place", "if(place < 280, place div 40, NULL)"])
def test_prefix_sum_handles_skewed_and_null_group_keys(spark, stretch):
    rows = [
        (None if position % 5 == 0 else "hot", position, position % 7)
        for position in range(300)
    ]
    df = table(spark, rows, "owner string, place long, n long")
    with session_settings(spark, MANY_PARTITIONS_CONF):
        result = with_prefix_sum(
            df,
            "before",
            col("n"),
            group="owner",
            stretch=expr(stretch),
            order=["place"],
        )
        totals = {row.place: row.before for row in result.collect()}
    assert totals == {
        position: sum(n for other_key, _, n in rows[:position] if other_key == key)
        for key, position, _ in rows
    }
