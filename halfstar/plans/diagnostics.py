"""Jobs that analyze the holdout errors of models fitted on the rating history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, inline, lit, struct

from halfstar.functions.calendar import format_month_key
from halfstar.functions.columns import aliased_exprs
from halfstar.functions.metrics import (
    count_missing,
    round_for_ranking,
    rmse,
    strict_rmse,
)
from halfstar.functions.scale import HALF_STAR_BIN_EDGES
from halfstar.operators.effects import CLAMPED, FIVE_EFFECTS, MOVIE_USER, ModelSpec
from halfstar.operators.histograms import histogram
from halfstar.operators.profiling import ACTIVE_USER_MIN_RATINGS
from halfstar.operators.ranking import top_k_overall
from halfstar.operators.uncertainty import DEFAULT_RESAMPLES, bootstrap_rmse
from halfstar.plans.models import fit_history
from halfstar.runtime.materialize import materialize
from halfstar.sources.tables import read_model_rows, read_table

# The relative rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def final_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final model's holdout RMSE, both strictly (null if any prediction is missing) and on scored rows."""
    return _predicted(spark, data_dir).agg(*_score_columns("pred"))


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed, absolute, squared and relative error of each prediction of the movie and user model."""
    errors = _non_null_predictions(spark, data_dir, MOVIE_USER).selectExpr(
        "probe_id", "rating", "pred", "pred - rating AS error"
    )
    return errors.select(
        "*",
        *aliased_exprs(
            absolute_error="abs(error)",
            squared_error="error * error",
            relative_error="error / rating",
        ),
    )


def rmse_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three models on the same holdout ratings, reporting any missing predictions."""
    with_effects = _predicted(spark, data_dir).dropna(
        subset=[term.effect for term in MOVIE_USER.terms]
    )
    specs = {1: MOVIE_USER, 2: FIVE_EFFECTS, 3: CLAMPED}
    predictions = with_effects.withColumns(
        {f"pred_{model_id}": spec.prediction() for model_id, spec in specs.items()}
    )
    scores = [
        struct(lit(model_id).alias("model"), *_score_columns(f"pred_{model_id}"))
        for model_id in specs
    ]
    return predictions.agg(array(*scores).alias("scores")).select(inline("scores"))


def effect_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and holdout RMSE for the global mean alone, after each added effect, and after clamping."""
    train = read_model_rows(spark, data_dir).withColumnRenamed("rating", "train_rating")
    probe = read_model_rows(spark, data_dir, "probe_ratings").withColumnRenamed(
        "rating", "probe_rating"
    )
    combined = train.unionByName(probe, allowMissingColumns=True)
    model = fit_history(spark, data_dir)
    predicted = model.transform(combined, trained_on="train_rating IS NOT NULL").dropna(
        subset="raw_pred"
    )
    specs = dict(
        enumerate([*map(CLAMPED.first, range(len(CLAMPED.terms) + 1)), CLAMPED])
    )
    predictions = predicted.withColumns(
        {f"pred_{stage}": spec.prediction() for stage, spec in specs.items()}
    )
    scores = [
        struct(
            lit(stage).alias("stage"),
            rmse("train_rating", f"pred_{stage}").alias("train_rmse"),
            F.count("probe_rating").alias("n_probe"),
            rmse("probe_rating", f"pred_{stage}").alias("probe_rmse"),
        )
        for stage in specs
    ]
    return predictions.agg(array(*scores).alias("scores")).select(inline("scores"))


def clamp_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predictions that clamping raises or lowers, with RMSE before and after, for active and other users."""
    group_cols = aliased_exprs(
        outcome="CASE WHEN pred > raw_pred THEN 'raised' WHEN pred < raw_pred THEN 'lowered' ELSE 'unchanged' END",
        active_user=f"n_user >= {ACTIVE_USER_MIN_RATINGS}",
    )
    metrics = [
        rmse("rating", "raw_pred").alias("rmse_before"),
        rmse("rating", "pred").alias("rmse_after"),
    ]
    return (
        _non_null_predictions(spark, data_dir)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n"), *metrics)
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the final model's error by the order of magnitude of the user and movie training rating counts."""
    support_buckets = {
        f"{entity}_support": f"bigint(rpad('1', length(string(n_{entity})), '0'))"
        for entity in ("user", "movie")
    }
    return _aggregate_errors(
        _non_null_predictions(spark, data_dir).select(
            "*", *aliased_exprs(**support_buckets)
        ),
        *support_buckets,
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the final model's error by month, by genre combination, by release year and overall."""
    segments = {
        "month": format_month_key("month_key"),
        "genres": col("genres"),
        "year": col("release_year").cast("string"),
        "all": lit(None).cast("string"),
    }
    predictions = _non_null_predictions(spark, data_dir).withColumns(segments)
    return _aggregate_errors(
        predictions.unpivot(["rating", "pred"], list(segments), "dimension", "segment"),
        "dimension",
        "segment",
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean predicted and actual rating in each half-star bin of the final model's predictions."""
    means = {"mean_pred": "pred", "mean_rating": "rating"}
    return histogram(
        _non_null_predictions(spark, data_dir), "pred", HALF_STAR_BIN_EDGES, means=means
    ).select("bin", "n", *means)


def largest_errors(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the holdout ratings with the largest absolute error under the final model, with their titles."""
    scored = _non_null_predictions(spark, data_dir).select(
        "probe_id", "user_id", "movie_id", "rating", "pred"
    )
    order = [round_for_ranking(expr("abs(pred - rating)")).desc(), col("probe_id")]
    top_errors = materialize(top_k_overall(scored, order, count)).frame
    # Both broadcasts hold at most ``count`` rows, so the catalog is scanned but never shuffled.
    titles = read_table(spark, data_dir, "movies").join(
        broadcast(top_errors), "movie_id", "left_semi"
    )
    with_titles = top_errors.join(broadcast(titles), "movie_id", "left")
    return with_titles.select(
        "place", "probe_id", "user_id", "movie_id", "title", "rating", "pred"
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail errors of the movie and user model for each actual rating."""
    quantiles = f"percentile_approx(abs(pred - rating), array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    by_rating = (
        _non_null_predictions(spark, data_dir, MOVIE_USER)
        .groupBy("rating")
        .agg(*aliased_exprs(n="count(1)", q=quantiles))
    )
    return by_rating.selectExpr(
        "rating", "n", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def bootstrap_rmse_interval(
    spark: SparkSession,
    data_dir: str,
    resamples: int = DEFAULT_RESAMPLES,
    seed: int = 1,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the movie and user model's RMSE, to distinguish real gains from noise."""
    return bootstrap_rmse(
        _predicted(spark, data_dir, MOVIE_USER),
        "probe_id",
        resamples=resamples,
        seed=seed,
    )


def _predicted(
    spark: SparkSession, data_dir: str, spec: ModelSpec = CLAMPED
) -> DataFrame:
    return fit_history(spark, data_dir, spec).transform(
        read_model_rows(spark, data_dir, "probe_ratings")
    )


def _non_null_predictions(
    spark: SparkSession, data_dir: str, spec: ModelSpec = CLAMPED
) -> DataFrame:
    return _predicted(spark, data_dir, spec).dropna(subset="raw_pred")


def _score_columns(prediction_col: str) -> list[Column]:
    return [
        F.count("*").alias("n"),
        count_missing("rating", prediction_col).alias("n_missing"),
        rmse("rating", prediction_col).alias("rmse_scored"),
        strict_rmse("rating", prediction_col).alias("rmse"),
    ]


def _aggregate_errors(scored: DataFrame, *keys: str) -> DataFrame:
    metrics = [
        *aliased_exprs(n="count(1)", bias="avg(pred - rating)"),
        rmse("rating", "pred").alias("rmse"),
    ]
    return scored.groupBy(*keys).agg(*metrics)
