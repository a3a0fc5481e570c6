"""Jobs that incrementally update stored tables from a recorded feed or dump.

The streaming jobs replay all recorded input and return the resulting table. Rerunning with the same
output directory resumes the job. To stream from a live directory, use ``halfstar.streaming`` directly.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, timestamp_micros, unix_micros

from halfstar.functions.metrics import count_missing, rmse
from halfstar.functions.scale import RATING_FIELDS
from halfstar.operators.effects import (
    CLAMPED,
    DEFAULT_PENALTY,
    MOVIE_USER,
    EffectModel,
    ModelSpec,
    fit_effects,
)
from halfstar.operators.joins import null_safe_anti_join
from halfstar.operators.promotion import compare_models
from halfstar.plans.models import fit_history
from halfstar.runtime.session import run_together
from halfstar.sources.models import (
    folder_in_use,
    has_model,
    load_model,
    put_in_use,
    save_model,
    write_model,
)
from halfstar.sources.store import Store, fingerprint
from halfstar.sources.tables import (
    to_model_rows,
    read_catalog,
    read_table,
    read_valid_ratings,
)
from halfstar.streaming import monitors
from halfstar.streaming.ingest import ingest_rating_lines
from halfstar.streaming.merging import LatestRatings
from halfstar.streaming.refresh import RefreshedEffects
from halfstar.streaming.scoring import score_feed
from halfstar.streaming.sources import DEFAULT_BATCHES, RATING_FEED, TEXT_LINES

TRAINING_ROWS = "training_rows"


def upsert_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert the feed into the stored ratings, keeping the latest rating per user and movie."""
    latest_ratings = LatestRatings(Store(spark, output_dir))
    latest_ratings.start_from(read_table(spark, data_dir, "ratings"))
    for batch in _split_by_arrival_time(
        read_table(spark, data_dir, "rating_feed"), batches
    ):
        latest_ratings.merge(batch)
    latest_ratings.compact()
    return latest_ratings.read().selectExpr(
        *RATING_FIELDS, "if(from_feed, 'rating_feed', 'ratings') AS source"
    )


def refresh_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Store movie and user effects fitted on historical ratings, and update them after each feed batch."""
    effects = RefreshedEffects(Store(spark, output_dir), penalty)
    effects.start_from(read_table(spark, data_dir, "ratings"))
    for batch in _split_by_arrival_time(
        read_table(spark, data_dir, "rating_feed"), batches
    ):
        effects.add(batch)
    return effects.read()


def refresh_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Backtest incremental refresh against a frozen model, scoring each feed batch before training on it.

    Returns one row per ``batch`` (1-based) with valid events: the event count ``n`` and the missing prediction counts
    of the frozen (history-only) and refreshed movie and user models. Both RMSEs cover only events that both predict.
    """
    store = Store(spark, output_dir)
    effects = RefreshedEffects(store)
    feed = read_table(spark, data_dir, "rating_feed")
    effects.start_from(read_table(spark, data_dir, "ratings"))
    for batch_number, batch in enumerate(
        _split_by_arrival_time(feed, batches) or [feed], 1
    ):
        effects.predict_then_add(batch, batch_number)
    refreshed_preds = store.read("predictions").withColumnRenamed("pred", "refreshed")
    paired_preds = (
        _load_or_train_model(store, data_dir, MOVIE_USER)
        .narrowed_to(refreshed_preds)
        .transform(refreshed_preds)
    )
    return paired_preds.groupBy("batch").agg(
        count("*").alias("n"),
        count_missing("rating", "pred").alias("n_missing_frozen"),
        count_missing("rating", "refreshed").alias("n_missing_refreshed"),
        rmse("rating", "pred").alias("rmse_frozen"),
        rmse("rating", expr("if(pred IS NULL, NULL, refreshed)")).alias(
            "rmse_refreshed"
        ),
    )


def retrain_and_promote_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Retrain the final model on historical and feed ratings, and promote it only if it outperforms the active model.

    If the output directory has no model, a baseline is first trained on historical ratings. Both models are evaluated
    on the probe ratings absent from both training sets, so this job also stores the training rows. The comparison and
    the promotion are committed atomically, after which loading from the output directory returns the selected model.
    Model subdirectories are named by an input fingerprint, so a rerun trains only models whose inputs have changed
    and never overwrites the active model.
    """
    store = Store(spark, output_dir)
    history = read_valid_ratings(spark, data_dir).select(*RATING_FIELDS)
    events = (
        read_valid_ratings(spark, data_dir, "rating_feed")
        .select("event_id", *RATING_FIELDS)
        .distinct()
        .drop("event_id")
    )

    def train_if_missing(name: str, ratings: DataFrame, *input_tables: str) -> str:
        subdir = f"{name}/{fingerprint(penalty, *(read_table(spark, data_dir, table) for table in input_tables))}"
        if not has_model(store.child(subdir)):
            with store.child(subdir).publish() as txn:
                train_df = to_model_rows(txn.write(TRAINING_ROWS, ratings))
                write_model(
                    fit_effects(
                        train_df,
                        CLAMPED,
                        penalty,
                        catalog=read_catalog(spark, data_dir),
                    ),
                    txn,
                )
        return subdir

    current_dir, retrained_dir = run_together(
        spark,
        lambda: (
            folder_in_use(store)
            if has_model(store)
            else train_if_missing("current", history, "ratings", "movies")
        ),
        lambda: train_if_missing(
            "retrained", history.union(events), "ratings", "movies", "rating_feed"
        ),
    )
    model_dirs = {"current": current_dir, "retrained": retrained_dir}
    snapshots = [
        store.child(subdir).current() for subdir in sorted({current_dir, retrained_dir})
    ]
    all_train_df = reduce(
        DataFrame.union,
        [
            snapshot.read(TRAINING_ROWS)
            for snapshot in snapshots
            if snapshot.parts(TRAINING_ROWS)
        ],
    )
    test_df = null_safe_anti_join(
        read_valid_ratings(spark, data_dir, "probe_ratings"),
        all_train_df,
        RATING_FIELDS,
    )
    models = {
        name: load_model(store.child(subdir)) for name, subdir in model_dirs.items()
    }
    with store.publish(compared=model_dirs) as txn:
        comparison = txn.write(
            "comparison", compare_models(models, to_model_rows(test_df))
        )
        put_in_use(model_dirs[comparison.where("in_use").first().model], txn)
    return comparison


def stream_ingest_rating_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Ingest rating files as they arrive, processing each line exactly once."""
    store = Store(spark, output_dir)
    lines = TEXT_LINES.replay(
        read_table(spark, data_dir, "rating_lines").select("line"), store, batches
    )
    ingest_rating_lines(lines, store).awaitTermination()
    return store.read("ratings")


def stream_period_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the mean rating per 30-day period."""
    return _run_monitor(
        monitors.period_means(), Store(spark, output_dir), data_dir, batches
    )


def stream_movie_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the regularized movie effects."""
    return _run_monitor(
        monitors.movie_effects(), Store(spark, output_dir), data_dir, batches
    )


def stream_user_bounds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update each user's minimum and maximum rating, initialized from historical ratings."""
    monitor = monitors.user_bounds()
    store = Store(spark, output_dir)
    monitor.start_from(read_valid_ratings(spark, data_dir), store)
    return _run_monitor(monitor, store, data_dir, batches)


def stream_daily_rmse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Monitor the movie and user model's daily RMSE against the target. A resumed stream reuses its saved model."""
    store = Store(spark, output_dir)
    return _run_monitor(
        monitors.daily_error(_load_or_train_model(store, data_dir, MOVIE_USER)),
        store,
        data_dir,
        batches,
    )


def stream_score_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Score each incoming rating with the saved final model, training it first if none exists."""
    store = Store(spark, output_dir)
    model = _load_or_train_model(store, data_dir, CLAMPED)
    score_feed(
        _replayed_feed(store, data_dir, batches), model, store
    ).awaitTermination()
    return store.read("scored")


def _load_or_train_model(store: Store, data_dir: str, spec: ModelSpec) -> EffectModel:
    model_store = store.child("model")
    if not has_model(model_store):
        save_model(fit_history(store.spark, data_dir, spec), model_store)
    return load_model(model_store)


def _split_by_arrival_time(feed: DataFrame, batches: int) -> list[DataFrame]:
    """Split the feed into consecutive, equal-width ``received_at`` intervals."""
    received_micros = unix_micros("received_at")
    min_micros, max_micros = feed.agg(
        F.min(received_micros), F.max(received_micros)
    ).first()
    if min_micros is None:
        return []
    boundaries = [
        timestamp_micros(
            lit(min_micros + (max_micros + 1 - min_micros) * index // batches)
        )
        for index in range(batches + 1)
    ]
    return [
        feed.where((feed.received_at >= start) & (feed.received_at < end))
        for start, end in pairwise(boundaries)
    ]


def _replayed_feed(store: Store, data_dir: str, batches: int) -> DataFrame:
    return RATING_FEED.replay(
        read_table(store.spark, data_dir, "rating_feed"), store, batches
    )


def _run_monitor(
    monitor: monitors.Monitor, store: Store, data_dir: str, batches: int
) -> DataFrame:
    monitor.follow(_replayed_feed(store, data_dir, batches), store).awaitTermination()
    monitor.compact(store)
    return monitor.read(store)
