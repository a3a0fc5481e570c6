"""Jobs that fit effect models on the rating history and predict the holdout ratings."""

from __future__ import annotations

from dataclasses import astuple
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from halfstar.functions.calendar import format_month_key
from halfstar.functions.columns import double_sql, aliased_exprs
from halfstar.functions.scale import MAX_RATING, MIN_RATING
from halfstar.operators.backfitting import DEFAULT_PASSES, backfit
from halfstar.operators.effects import (
    BOUND_COLUMNS,
    CLAMPED,
    DEFAULT_PENALTY,
    FIVE_EFFECTS,
    GENRES,
    MONTH,
    MOVIE,
    MOVIE_USER,
    USER,
    YEAR,
    EffectModel,
    ModelSpec,
    Term,
    fit_effects,
)
from halfstar.operators.joins import lookup
from halfstar.operators.joint import fit_jointly
from halfstar.runtime.materialize import materialize, create_parameter_table
from halfstar.sources.models import load_model, save_model, write_model
from halfstar.sources.store import Store
from halfstar.sources.tables import (
    to_model_rows,
    read_catalog,
    read_model_rows,
    read_table,
    read_valid_ratings,
)


def fit_history(
    spark: SparkSession,
    data_dir: str,
    spec: ModelSpec = CLAMPED,
    penalty: float = DEFAULT_PENALTY,
) -> EffectModel:
    """Fit a model on all valid ratings. The catalog is read only if the model needs it."""
    catalog = (
        read_catalog(spark, data_dir) if {GENRES, YEAR} & set(spec.terms) else None
    )
    return fit_effects(read_model_rows(spark, data_dir), spec, penalty, catalog=catalog)


def effect_movie(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Estimate each movie's deviation from the global mean, shrunk toward zero for movies with few ratings."""
    return _fit_effects_through(spark, data_dir, MOVIE, penalty)


def effect_user(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Estimate each user's rating bias from the residuals of the movie effect."""
    return _fit_effects_through(spark, data_dir, USER, penalty)


def effect_month(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Estimate each calendar month's effect from the residuals of the movie and user effects."""
    month_effects = _fit_effects_through(spark, data_dir, MONTH, penalty)
    return month_effects.select(
        format_month_key(MONTH.key).alias("rating_month"), "n", MONTH.effect
    )


def effect_genre(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Estimate each genre combination's effect from the residuals of the movie, user and month effects."""
    return _fit_effects_through(spark, data_dir, GENRES, penalty)


def effect_release_year(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Estimate each release year's effect from the residuals of the other four effects."""
    return _fit_effects_through(spark, data_dir, YEAR, penalty)


def predict_movie_user(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Model 1: predict every holdout rating from the global mean and the movie and user effects."""
    return _predict_requests(spark, data_dir, MOVIE_USER, penalty).drop("raw_pred")


def predict_five_effects(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Model 2: predict every holdout rating from the movie, user, month, genre and release-year effects."""
    return _predict_requests(spark, data_dir, FIVE_EFFECTS, penalty).drop("raw_pred")


def predict_clamped(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Model 3: return the predictions of model 2, before and after clamping to each user's rating range."""
    return _predict_requests(spark, data_dir, CLAMPED, penalty)


def explain_predictions(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return the components of each holdout prediction: the global mean, five effects and user bounds."""
    predictions = fit_history(spark, data_dir, CLAMPED, penalty).transform(
        _load_enriched_requests(spark, data_dir)
    )
    return predictions.select(
        "probe_id", "mu", *[term.effect for term in CLAMPED.terms], *BOUND_COLUMNS
    )


def predict_with_fallback(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Predict every request from the available effects; a cold-start movie can still use its genres and year."""
    requests = _load_enriched_requests(spark, data_dir)
    effect_cols = [term.effect for term in CLAMPED.terms]
    n_known_sql = " + ".join(f"int({effect} IS NOT NULL)" for effect in effect_cols)
    scored = (
        fit_history(spark, data_dir, CLAMPED, penalty)
        .transform(requests)
        .select("*", *aliased_exprs(n_known=n_known_sql))
    )
    filled = scored.fillna(
        dict.fromkeys(effect_cols, 0.0)
        | dict(zip(BOUND_COLUMNS, (MIN_RATING, MAX_RATING)))
    )
    return filled.select("probe_id", "n_known", CLAMPED.prediction().alias("pred"))


def fit_and_save_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit the final model, save it for downstream jobs, and return every estimate of the saved model."""
    store = Store(spark, output_dir)
    save_model(fit_history(spark, data_dir, CLAMPED, penalty), store)
    model = load_model(store)

    def select_estimates(name: str, term: Term, value_col: str) -> DataFrame:
        level = (
            format_month_key(term.key)
            if term == MONTH
            else col(term.key).cast("string")
        )
        return model.tables[term].frame.select(lit(name), level, term.count, value_col)

    mean_rows = [("mu", None, model.sizes[0], model.means[0])] if model.sizes[0] else []
    estimate_dfs = [
        create_parameter_table(
            spark, mean_rows, "term string, level string, n long, estimate double"
        )
    ]
    estimate_dfs += [
        select_estimates(term.name, term, term.effect) for term in model.spec.terms
    ]
    estimate_dfs += [
        select_estimates(name, USER, bound)
        for name, bound in zip(("user_min", "user_max"), BOUND_COLUMNS)
    ]
    return reduce(DataFrame.union, estimate_dfs)


def backfit_five_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
    passes: int = DEFAULT_PASSES,
) -> DataFrame:
    """Refine the five-effect model by backfitting, save the final model, and return the metrics of each pass."""
    model, pass_metrics = backfit(
        read_model_rows(spark, data_dir), read_catalog(spark, data_dir), penalty, passes
    )
    report = create_parameter_table(
        spark,
        map(astuple, pass_metrics),
        "pass_no int, train_rmse double, objective double",
    )
    with Store(spark, output_dir).publish() as staging:
        write_model(model, staging)
        staging.write("passes", report)
    return staging.read("passes")


def joint_movie_user_effects(
    spark: SparkSession, data_dir: str, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit movie and user effects jointly to convergence and return each movie's and user's adjusted mean rating."""
    model = fit_jointly(read_valid_ratings(spark, data_dir), penalty)
    mean_sql = double_sql(model.means[0])
    movies, users = (
        model.effects(term).selectExpr(
            f"'{term.name}' AS term",
            f"{term.key} AS id",
            "n",
            f"{mean_sql} + {term.effect} AS adjusted_mean",
        )
        for term in (MOVIE, USER)
    )
    return movies.union(users)


def _fit_effects_through(
    spark: SparkSession, data_dir: str, term: Term, penalty: float
) -> DataFrame:
    spec = FIVE_EFFECTS.first(FIVE_EFFECTS.terms.index(term) + 1)
    return fit_history(spark, data_dir, spec, penalty).effects(term)


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all holdout rows, including invalid ones, without the target ``rating`` column."""
    return to_model_rows(read_table(spark, data_dir, "probe_ratings")).drop("rating")


def _load_enriched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requests with genres and year from the catalog, since a model only has these for its training movies."""
    return lookup(
        _load_requests(spark, data_dir),
        materialize(read_catalog(spark, data_dir).drop("title")),
        MOVIE.key,
    )


def _predict_requests(
    spark: SparkSession, data_dir: str, spec: ModelSpec, penalty: float
) -> DataFrame:
    predictions = fit_history(spark, data_dir, spec, penalty).transform(
        _load_requests(spark, data_dir)
    )
    return predictions.select("probe_id", "user_id", "movie_id", "raw_pred", "pred")
