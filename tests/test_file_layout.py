"""Tests that stored tables are written in a single pass and laid out for data skipping."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from halfstar.operators.splits import holdout, unpack_holdout
from halfstar.plans.files import find_user_rows
from halfstar.plans.views import ratings_of_user
from halfstar.sources.dumps import load_dump, parse_ratings
from halfstar.sources.store import RETAINED_SNAPSHOTS, PARTS_PER_MERGE
from halfstar.sources.tables import read_model_rows, write_table
from tests.support import count_scanned_rows, table


def test_dump_is_scanned_once_for_valid_and_quarantine_tables(spark, store):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    # Every tenth line is deliberately malformed.
    lines = spark.range(100).selectExpr(
        "if(id % 10 = 0, 'broken', id || '::2::3.5::4') AS line"
    )
    ratings = load_dump(
        lines.mapInArrow(count_rows, "line string"), parse_ratings, store, "ratings"
    )
    assert (
        rows_read.value == 100
        and ratings.columns == ["user_id", "movie_id", "rating", "ts"]
        and ratings.count() == 90
    )
    assert store.read("quarantine").collect() == [("broken", "field_count")] * 10


def test_appends_preserve_sparse_quarantine_while_ratings_are_compacted(spark, store):
    n_batches = PARTS_PER_MERGE + RETAINED_SNAPSHOTS + 1
    for batch in range(n_batches):
        lines = table(
            spark, zip([f"{batch}::2::3::4", *[""] * (batch == 1)]), "line string"
        )
        with store.publish() as transaction:
            parse_ratings(lines).write(transaction, "ratings", append=True)
        assert batch or store.read("quarantine").isEmpty()
    assert store.read("ratings").count() == n_batches and store.read(
        "quarantine"
    ).collect() == [("", "blank")]
    assert (
        len(list(Path(store.folder.path, "ratings-quarantine").iterdir()))
        == RETAINED_SNAPSHOTS + 2
    )


def test_user_lookup_skips_most_row_groups_after_writing_unsorted_ratings(
    spark, store, tmp_path
):
    columns = (
        "id AS rating_id",
        "pmod(xxhash64(id), 100000) AS user_id",
        "1L AS movie_id",
        "3D AS rating",
        "id AS ts",
    )
    ratings = spark.range(200_000, numPartitions=40).selectExpr(*columns)
    user_id = ratings.first().user_id
    expected = ratings.where(col("user_id") == user_id).collect()
    ratings.write.parquet(f"{tmp_path}/plain/ratings.parquet")
    write_table(ratings, f"{tmp_path}/tables", "ratings")
    with store.publish() as transaction:
        transaction.write("ratings", ratings)
    assert (
        count_scanned_rows(ratings_of_user(spark, f"{tmp_path}/plain", user_id))
        == 200_000
    )
    lookups = ratings_of_user(spark, f"{tmp_path}/tables", user_id), find_user_rows(
        spark, store.folder.path, user_id
    )
    for lookup_df in lookups:
        assert sorted(lookup_df.collect()) == expected and count_scanned_rows(
            lookup_df
        ) <= 5_000 * (len(expected) + 2)


def test_stored_holdout_splits_scan_only_their_own_rows(spark, typical_dir):
    for split_df in unpack_holdout(
        holdout(read_model_rows(spark, typical_dir), store=True)
    ):
        assert count_scanned_rows(split_df) == split_df.count()
