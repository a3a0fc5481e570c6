"""Point-in-time features: running aggregates over strictly earlier rows, and predictions based on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, lit, pmod

from halfstar.functions.columns import double_sql, aliased_exprs
from halfstar.functions.scale import MAX_RATING, MIN_RATING, clamp
from halfstar.operators.effects import DEFAULT_PENALTY, MOVIE, USER
from halfstar.operators.joins import lookup
from halfstar.runtime.materialize import materialize, stage
from halfstar.runtime.parquet import SORTED_STAGING_WRITE_OPTIONS
from halfstar.runtime.session import get_shuffle_partitions, get_required_partitions

SLICES_PER_TASK = 16
# SQL for merging two partial aggregates, where the aggregate of an empty set is null.
MERGE_SQL_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def predict_point_in_time(
    ratings_df: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Predict each valid rating from ratings with an earlier ``ts``, avoiding leakage from simultaneous or later rows.

    Adds ``n_movie`` and ``n_user``, the prior row counts of the movie and user; ``mu``, the mean of all prior rows;
    ``movie_pred``, that mean plus the regularised movie effect; ``raw_pred``, which adds the regularised mean of the
    user's prior residuals against their own ``movie_pred``; and ``pred``, clamped to the user's prior rating range or,
    if there is none, to the rating scale. Rows at the earliest timestamp have a null mean and null predictions.
    """

    def build_effect_sql(total: str, count: str) -> str:
        return f"if({count} > 0, ({total}) / ({count} + {double_sql(penalty)}), 0)"

    n_rows = ratings_df.count()
    count_agg = ("sum", "1L")
    rating_sum_agg = ("sum", "rating")
    rows = ratings_df.withColumn("_all", lit(0))
    movie_history_df = with_prior_aggregates(
        rows, MOVIE.key, "ts", n_rows, n_movie=count_agg, _movie_stars=rating_sum_agg
    )
    global_history_df = with_prior_aggregates(
        movie_history_df,
        "_all",
        "ts",
        n_rows,
        outline=rows,
        _n=count_agg,
        _stars=rating_sum_agg,
    )
    # Counts and rating sums take far fewer bytes than their ratios, so stage those and derive the ratios on read.
    staged_df = stage(
        global_history_df.drop("_all"), options=SORTED_STAGING_WRITE_OPTIONS
    )
    means_df = staged_df.select(
        *ratings_df.columns,
        *aliased_exprs(mu="try_divide(_stars, _n)"),
        "n_movie",
        "_movie_stars",
    )

    movie_pred_sql = (
        f"(mu + {build_effect_sql('_movie_stars - n_movie * mu', 'n_movie')})"
    )
    user_aggs = dict(
        _excess=("sum", f"rating - {movie_pred_sql}"),
        _low=("min", "rating"),
        _high=("max", "rating"),
    )
    user_history_df = with_prior_aggregates(
        means_df, USER.key, "ts", n_rows, n_user=count_agg, **user_aggs
    )
    features_df = user_history_df.select(
        *ratings_df.columns,
        "mu",
        "n_movie",
        *aliased_exprs(movie_pred=movie_pred_sql),
        "n_user",
        *user_aggs,
    )
    raw_pred_df = features_df.select(
        "*",
        *aliased_exprs(
            raw_pred=f"movie_pred + {build_effect_sql('_excess', 'n_user')}"
        ),
    )
    with_bounds_df = raw_pred_df.fillna({"_low": MIN_RATING, "_high": MAX_RATING})
    return with_bounds_df.withColumn("pred", clamp("raw_pred", "_low", "_high")).drop(
        *user_aggs
    )


def with_prior_aggregates(
    rows: DataFrame,
    key: str,
    time_col: str,
    n_rows: int,
    outline: DataFrame | None = None,
    **agg_specs: tuple[str, str],
) -> DataFrame:
    """Add aggregates, given as ``name=(sum | min | max, SQL)``, over rows with the same key and a strictly earlier time.

    An empty sum is 0. Keys and times must not be null. ``n_rows`` is the approximate row count and only affects
    partitioning. ``rows`` is scanned three times, or once if ``outline`` is given: a cheaper source of the same rows,
    with at least the columns that the aggregates need.

    Sampled timestamps serve as range boundaries that split each key's history into slices, so the number of slices is
    proportional to the key's row count. Each slice is sorted independently, then merged with the aggregates of the
    preceding slices. Rows exactly on a boundary share a timestamp and never contribute to each other's aggregates, so
    they need not be in the same partition, however many there are.
    """
    outline, n_partitions = (
        rows if outline is None else outline
    ), get_required_partitions(rows.sparkSession, n_rows)
    sample_fraction = min(
        SLICES_PER_TASK
        * (n_partitions or get_shuffle_partitions(rows.sparkSession))
        / max(n_rows, 1),
        1.0,
    )
    boundaries_df = (
        outline.sample(sample_fraction, seed=0)
        .groupBy(key)
        .agg(*aliased_exprs(_fences=f"sort_array(collect_set(`{time_col}`))"))
    )
    boundaries = materialize(boundaries_df, most="coalesce(max(size(_fences)), 0)")
    sliced_df, sliced_outline_df = (
        _with_slice_id(lookup(df, boundaries, key), time_col, boundaries.facts["most"])
        for df in (rows, outline)
    )
    agg_exprs = {
        name: F.expr(f"{agg_func}({value_sql})")
        for name, (agg_func, value_sql) in agg_specs.items()
    }

    slice_totals_df = (
        sliced_outline_df.where("_is_fenced")
        .groupBy(key, "_slice")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    prior_slices_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_exprs = {
        f"_carried_{name}": F.expr(f"{agg_func}(`{name}`)").over(prior_slices_window)
        for name, (agg_func, _) in agg_specs.items()
    }
    prefix_table = materialize(
        slice_totals_df.withColumns(prefix_exprs).drop(*agg_specs)
    )

    slice_window = Window.partitionBy(key, "_slice", "_spread")
    prior_times_window = slice_window.orderBy("_moment").rangeBetween(
        Window.unboundedPreceding, -1
    )
    salted_df = sliced_df.withColumn(
        "_spread", F.expr("if(_slice % 2 = 1, spark_partition_id(), 0)")
    )
    if n_partitions:
        # Repartition so that oversized tasks do not spill. Partitioning by a constant key would trigger another shuffle.
        partition_id = pmod(F.hash(key, "_slice", "_spread"), lit(n_partitions))
        salted_df = salted_df.withColumn("_spread", partition_id).repartitionById(
            n_partitions, col("_spread")
        )
    salted_df = salted_df.withColumn(
        "_moment", dense_rank().over(slice_window.orderBy(time_col))
    )
    within_slice_df = salted_df.withColumns(
        {name: expr.over(prior_times_window) for name, expr in agg_exprs.items()}
    )
    merged_exprs = {
        name: MERGE_SQL_TEMPLATES[agg_func].format(f"`{name}`", f"`_carried_{name}`")
        for name, (agg_func, _) in agg_specs.items()
    }
    return lookup(within_slice_df, prefix_table, [key, "_slice"]).select(
        *rows.columns, *aliased_exprs(**merged_exprs)
    )


def _with_slice_id(df: DataFrame, time_col: str, max_boundaries: int) -> DataFrame:
    """Assign slice IDs by binary search: even for rows between boundaries, odd for rows exactly on a boundary."""
    df = df.withColumn("_below", lit(0))
    for step in (1 << power for power in reversed(range(max_boundaries.bit_length()))):
        is_after_boundary = f"get(_fences, _below + {step - 1}) < `{time_col}`"
        df = df.withColumn(
            "_below", F.expr(f"_below + if({is_after_boundary}, {step}, 0)")
        )
    slice_cols = aliased_exprs(
        _slice=f"2 * _below + int(get(_fences, _below) <=> `{time_col}`)",
        _is_fenced="_fences IS NOT NULL",
    )
    return df.select("*", *slice_cols).drop("_below", "_fences")
