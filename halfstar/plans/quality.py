"""Jobs that summarize a rating table and detect data quality issues and train/test leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    isnull,
    lit,
    substring,
    when,
)

from halfstar.functions.calendar import UNDATED_KEY, format_month_key
from halfstar.functions.columns import aliased_exprs
from halfstar.functions.scale import RATING_FIELDS, is_valid, is_valid_rating
from halfstar.operators.joins import flag_known_keys, null_safe_anti_join
from halfstar.sources.tables import read_model_rows, read_table, read_valid_ratings

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
SKETCH_PRECISION = 14


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the valid ratings: row, user and movie counts, mean rating, time range and density."""
    pair_stats = (
        read_valid_ratings(spark, data_dir)
        .groupBy("user_id", "movie_id")
        .agg(
            *aliased_exprs(
                ratings="count(1)",
                stars="sum(rating)",
                earliest="min(ts)",
                latest="max(ts)",
            )
        )
    )
    overview = pair_stats.agg(
        *aliased_exprs(
            n="coalesce(sum(ratings), 0)",
            n_users="count(DISTINCT user_id)",
            n_movies="count(DISTINCT movie_id)",
            n_pairs="count(1)",
            mean_rating="sum(stars) / sum(ratings)",
            first_ts="min(earliest)",
            last_ts="max(latest)",
        )
    )
    return overview.withColumn(
        "density", expr("try_divide(n_pairs, double(n_users) * n_movies)")
    )


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, off-scale ratings, ratings of uncataloged movies, and duplicate rows and user-movie pairs.

    The counts roll up from distinct rows to pairs to movies, so the table is scanned only once.
    """
    row_count = col("count")
    distinct_rows = (
        read_table(spark, data_dir, "ratings").groupBy(*RATING_FIELDS).count()
    )
    row_checks = {
        "null_user": isnull("user_id"),
        "null_movie": isnull("movie_id"),
        "null_rating": isnull("rating"),
        "null_ts": isnull("ts"),
        "off_scale": ~is_valid_rating(),
    }
    pair_counts = distinct_rows.groupBy("user_id", "movie_id").agg(
        *[
            F.sum(when(is_violation, row_count)).alias(name)
            for name, is_violation in row_checks.items()
        ],
        F.sum(when(is_valid(), row_count - 1)).alias("repeated_row"),
        (F.sum(when(is_valid(), row_count)) - 1).alias("repeated_pair"),
        F.sum(row_count).alias("ratings"),
    )
    check_names = [*row_checks, "repeated_row", "repeated_pair"]
    movie_counts = pair_counts.groupBy("movie_id").agg(
        *aliased_exprs(**{name: f"sum({name})" for name in [*check_names, "ratings"]})
    )
    catalog_ids = read_table(spark, data_dir, "movies").select(
        "movie_id", lit(True).alias("listed")
    )
    violations = movie_counts.join(catalog_ids, "movie_id", "left").selectExpr(
        *check_names,
        "if(movie_id IS NOT NULL AND listed IS NULL, ratings, 0) AS unlisted_movie",
    )
    totals = violations.agg(
        *aliased_exprs(
            **{name: f"coalesce(sum({name}), 0)" for name in violations.columns}
        )
    )
    return totals.unpivot([], None, "fault", "n")


def probe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the holdout ratings by whether their user, movie and month appear in the training data."""
    flag_to_key = {
        "user_seen": "user_id",
        "movie_seen": "movie_id",
        "month_seen": "month_key",
    }
    flagged = flag_known_keys(
        read_model_rows(spark, data_dir, "probe_ratings"),
        read_model_rows(spark, data_dir),
        flag_to_key,
    )
    coverage = flagged.withColumn(
        "month_seen", expr(f"month_seen AND month_key != {UNDATED_KEY}")
    )
    return coverage.groupBy(*flag_to_key).agg(
        *aliased_exprs(
            n="count(1)",
            n_users="count(DISTINCT user_id)",
            n_movies="count(DISTINCT movie_id)",
        )
    )


def probe_ratings_not_in_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout ratings, excluding leaked duplicates of training rows."""
    return null_safe_anti_join(
        read_table(spark, data_dir, "probe_ratings"),
        read_table(spark, data_dir, "ratings"),
    )


def feed_rows_not_in_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed records that do not duplicate a stored rating."""
    feed = read_table(spark, data_dir, "rating_feed").drop("received_at")
    return null_safe_anti_join(feed, read_table(spark, data_dir, "ratings"))


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users and movies per month, per year and overall, by merging monthly HLL sketches."""
    monthly_sketches = (
        read_model_rows(spark, data_dir)
        .groupBy("month_key")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
            hll_sketch_agg("movie_id", SKETCH_PRECISION).alias("movies"),
        )
    )
    month = format_month_key("month_key")
    period_sketches = monthly_sketches.withColumn(
        "period", explode(array(month, substring(month, 1, 4), lit("all")))
    )
    estimates = {
        f"n_{sketch_col}": f"hll_sketch_estimate(hll_union_agg({sketch_col}))"
        for sketch_col in ("users", "movies")
    }
    return (
        period_sketches.dropna(subset="period")
        .groupBy("period")
        .agg(*aliased_exprs(n="sum(n)", **estimates))
    )
