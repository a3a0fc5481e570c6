"""Holdout and cross-validation splits in which every held-out user and movie also appears in the training set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

from halfstar.functions.columns import aliased_exprs
from halfstar.operators.joins import HotKeyDetector, lookup, flag_known_keys
from halfstar.operators.ranking import with_shuffled_row_number
from halfstar.operators.sampling import compute_quartile_strata, build_sample_conditions
from halfstar.runtime.materialize import MaterializedTable, materialize, stage

# Hash salts that derive three independent random orderings from a single seed.
VALIDATION_TAG = "holdout"
TEST_TAG = "inner"
FOLD_TAG = "fold"


@dataclass(frozen=True)
class SplitSettings:
    """Split parameters and the names of the id, target and key columns."""

    seed: int = 1
    fraction: float = 0.1
    folds: int = 10
    id_column: str = "rating_id"
    target: str = "rating"
    # Every held-out value of these columns must appear in the training set.
    keys: tuple[str, ...] = ("user_id", "movie_id")

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError("cross-validation needs at least two folds")


DEFAULT_SPLIT = SplitSettings()


def stratified_sample(
    df: DataFrame, settings: SplitSettings = DEFAULT_SPLIT, tag: str = VALIDATION_TAG
) -> DataFrame:
    """Add ``stratum`` and a ``drawn`` flag that selects an exact fraction of each stratum."""
    strata = compute_quartile_strata(df, settings.target)
    (is_sampled,) = build_sample_conditions(
        df,
        strata,
        settings.id_column,
        fraction=settings.fraction,
        seeds=[settings.seed],
        tag=tag,
    )
    return df.withColumns({"stratum": strata.number(), "drawn": is_sampled})


def holdout(
    df: DataFrame,
    settings: SplitSettings = DEFAULT_SPLIT,
    tag: str = VALIDATION_TAG,
    store: bool = False,
) -> DataFrame:
    """Flag a stratified sample as ``drawn``, and sampled rows whose keys all appear in unsampled rows as ``held_out``.

    Each scan of the result rehashes every id. Set ``store`` to stage it for repeated reads, such as model fitting.
    """
    sampled_df = stratified_sample(df, settings, tag).drop("stratum")
    return _build_holdouts(
        stage(sampled_df, route_by="drawn") if store else sampled_df,
        {"held_out": "drawn"},
        settings.keys,
    )


def holdout_with_strata(
    df: DataFrame, settings: SplitSettings = DEFAULT_SPLIT
) -> DataFrame:
    """Build the same split as ``holdout``, keeping the ``stratum`` column."""
    return _build_holdouts(
        stratified_sample(df, settings), {"held_out": "drawn"}, settings.keys
    )


def unpack_holdout(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and held-out sets of a ``holdout`` result."""
    return split_df.where("NOT held_out").drop("held_out"), split_df.where(
        "held_out"
    ).drop("held_out")


def repeated_holdouts(
    df: DataFrame, seeds: Sequence[int], settings: SplitSettings = DEFAULT_SPLIT
) -> DataFrame:
    """Add ``held_out``, an array with one ``holdout`` flag per seed, using the same number of passes as a single seed."""
    strata = compute_quartile_strata(df, settings.target)
    sample_conditions = build_sample_conditions(
        df,
        strata,
        settings.id_column,
        fraction=settings.fraction,
        seeds=seeds,
        tag=VALIDATION_TAG,
    )
    labels = {f"_held_{index}": f"_drawn_{index}" for index in range(len(seeds))}
    splits_df = _build_holdouts(
        stage(df.withColumns(dict(zip(labels.values(), sample_conditions)))),
        labels,
        settings.keys,
    )
    return splits_df.withColumn("held_out", array(*labels)).drop(
        *labels, *labels.values()
    )


def nested_split(
    df: DataFrame, settings: SplitSettings = DEFAULT_SPLIT
) -> dict[str, DataFrame]:
    """Hold out a ``validation`` set, then split the remainder into ``train`` and ``test`` in the same way.

    Each set has ``drawn_outer`` and ``drawn_inner`` columns, which flag the two samples before coverage repair.
    """
    dev_df, validation_df = unpack_holdout(
        holdout(df, settings).withColumnRenamed("drawn", "drawn_outer")
    )
    train_df, test_df = unpack_holdout(
        holdout(dev_df, settings, TEST_TAG).withColumnRenamed("drawn", "drawn_inner")
    )
    return {
        "train": train_df,
        "test": test_df,
        "validation": validation_df.withColumn("drawn_inner", lit(False)),
    }


def assign_folds(df: DataFrame, settings: SplitSettings = DEFAULT_SPLIT) -> DataFrame:
    """Add a 1-based ``fold`` by assigning shuffled rows round-robin, so fold sizes differ by at most one."""
    numbered_df = with_shuffled_row_number(
        df, settings.id_column, "fold", seed=settings.seed, tag=FOLD_TAG
    )
    return numbered_df.withColumn(
        "fold", expr(f"int((fold - 1) % {settings.folds} + 1)")
    )


def cross_validation_folds(
    df: DataFrame, settings: SplitSettings = DEFAULT_SPLIT
) -> DataFrame:
    """Add ``fold`` and ``held_out``. A row is held out for testing only if all its keys appear in other folds."""
    return cross_validation_folds_with_counts(df, settings)[0]


def cross_validation_folds_with_counts(
    df: DataFrame, settings: SplitSettings = DEFAULT_SPLIT
) -> tuple[DataFrame, dict[str, MaterializedTable]]:
    """Return ``cross_validation_folds`` and, for each key, the row count ``n`` per value, computed in the same pass."""
    folds_df = assign_folds(df, settings)
    labels = {"held_out": "fold"}
    metric_exprs = {"total": f"coalesce(sum(n), 1) / {len(settings.keys)}"}
    for key in settings.keys:
        metric_exprs[f"confined_{key}"] = (
            f"count_if(_confined_held_out AND `{key}` IS NOT NULL)"
        )
        metric_exprs[f"most_{key}"] = f"coalesce(max(if(`{key}` IS NULL, 0, n)), 0)"
    key_stats = materialize(
        _compute_key_stats(folds_df, labels, settings.keys), **metric_exprs
    )
    uncovered_by_key = {}
    counts_by_key = {}
    for key in settings.keys:
        uncovered_by_key[key] = key_stats.where(
            f"`{key}` IS NOT NULL AND _confined_held_out",
            key_stats.facts[f"confined_{key}"],
        )
        count_metrics = {
            "total": key_stats.facts["total"],
            "most": key_stats.facts[f"most_{key}"],
        }
        counts_by_key[key] = replace(
            key_stats,
            frame=key_stats.frame.where(f"`{key}` IS NOT NULL"),
            facts=count_metrics,
        )
    return _flag_held_out_candidates(folds_df, labels, uncovered_by_key), counts_by_key


def repair_coverage(
    df: DataFrame, labels: Mapping[str, str], keys: Sequence[str], store: bool = False
) -> DataFrame:
    """Return the test candidates, flagging those that can be held out without removing a key value from training.

    ``labels`` maps each output boolean column to an existing column that identifies the row's candidate set:
    a fold number, or true for a single sample; 0 or false means none. A candidate is held out unless
    all rows for one of its key values are in its own set. The repair is single-pass: candidates moved back to
    training do not provide coverage for others. The result is staged if ``store`` is set or reading it needs a shuffle.
    """
    uncovered_df = _compute_key_stats(df, labels, keys).where(
        " OR ".join(f"_confined_{flag}" for flag in labels)
    )
    uncovered = materialize(
        uncovered_df.drop("n"), **{key: f"count(`{key}`)" for key in keys}
    )
    uncovered_by_key = {
        key: uncovered.where(f"`{key}` IS NOT NULL", uncovered.facts[key])
        for key in keys
    }
    return _flag_held_out_candidates(df, labels, uncovered_by_key, store)


def mark_covered(
    candidates_df: DataFrame,
    train_df: DataFrame,
    keys: Sequence[str] = DEFAULT_SPLIT.keys,
) -> DataFrame:
    """Add a ``covered`` flag that is true when all of a candidate's keys appear in a separate training table."""
    flags = {f"_seen_{index}": key for index, key in enumerate(keys)}
    return (
        flag_known_keys(candidates_df, train_df, flags)
        .withColumn("covered", expr(" AND ".join(flags)))
        .drop(*flags)
    )


class SplitError(ValueError):
    """Raised when a split violates an invariant that downstream evaluation relies on."""


def check_coverage(
    train_df: DataFrame,
    held_out_df: DataFrame,
    keys: Sequence[str] = DEFAULT_SPLIT.keys,
) -> None:
    """Raise ``SplitError`` unless every held-out value of every key appears in the training set."""
    combined_df = train_df.select(*keys, lit(True).alias("_trains")).union(
        held_out_df.select(*keys, lit(False))
    )
    coverage_df = combined_df.groupingSets([[key] for key in keys], *keys).agg(
        *aliased_exprs(_known="bool_or(_trains)")
    )
    uncovered_count = coverage_df.where("NOT _known").count()
    if uncovered_count:
        raise SplitError(
            f"{uncovered_count} held-out values of {' or '.join(keys)} do not occur in training"
        )


def check_partition(
    df: DataFrame,
    split_dfs: Sequence[DataFrame],
    id_column: str = DEFAULT_SPLIT.id_column,
) -> None:
    """Raise ``SplitError`` unless ``split_dfs`` together contain each row of ``df`` exactly once and no extra rows."""
    signed_ids_df = df.select(id_column, lit(-1).alias("_entry"))
    for split_df in split_dfs:
        signed_ids_df = signed_ids_df.union(split_df.select(id_column, lit(1)))
    mismatch_count = (
        signed_ids_df.groupBy(id_column)
        .agg(*aliased_exprs(_balance="sum(_entry)"))
        .where("_balance != 0")
        .count()
    )
    if mismatch_count:
        raise SplitError(
            f"{mismatch_count} rows were lost, repeated or invented by the split"
        )


def _build_holdouts(
    sampled_df: DataFrame, labels: Mapping[str, str], keys: Sequence[str]
) -> DataFrame:
    """Repair coverage for one or more samples. Each is just a filter on the id, so only sampled rows are joined and staged."""
    false_flags = dict.fromkeys([*labels.values(), *labels], lit(False))
    unsampled_df = sampled_df.where(
        f"NOT ({' OR '.join(labels.values())})"
    ).withColumns(false_flags)
    return unsampled_df.unionByName(
        repair_coverage(sampled_df, labels, keys, store=True)
    )


def _compute_key_stats(
    df: DataFrame, labels: Mapping[str, str], keys: Sequence[str]
) -> DataFrame:
    """Compute each key value's row count ``n`` and, per label, whether all its rows are in a single candidate set."""
    uncovered_exprs = {
        f"_confined_{flag}": f"min(int(`{label}`)) = max(int(`{label}`)) AND min(int(`{label}`)) != 0"
        for flag, label in labels.items()
    }
    return df.groupingSets([[key] for key in keys], *keys).agg(
        *aliased_exprs(n="count(1)", **uncovered_exprs)
    )


def _flag_held_out_candidates(
    df: DataFrame,
    labels: Mapping[str, str],
    uncovered_by_key: Mapping[str, MaterializedTable],
    store: bool = False,
) -> DataFrame:
    """Return the candidates, flagged as held out unless ``uncovered_by_key`` marks one of their key values for that label."""
    flagged_df = df.select(
        "*",
        *aliased_exprs(
            **{flag: f"int(`{label}`) != 0" for flag, label in labels.items()}
        ),
    )
    candidates_df = flagged_df.where(" OR ".join(labels))
    uncovered_columns = [f"_confined_{flag}" for flag in labels]
    hot_key_detector = HotKeyDetector(candidates_df)
    updated_flags = {
        flag: expr(f"`{flag}` AND `{column}` IS NOT TRUE")
        for flag, column in zip(labels, uncovered_columns)
    }
    for key, uncovered in uncovered_by_key.items():
        if uncovered.rows:
            joined_df = lookup(
                candidates_df,
                uncovered.select(f"`{key}`", *uncovered_columns),
                key,
                hot=hot_key_detector,
            )
            candidates_df = joined_df.withColumns(updated_flags).drop(
                *uncovered_columns
            )
    if store or not all(
        uncovered.fits_broadcast for uncovered in uncovered_by_key.values()
    ):
        return stage(candidates_df, route_by=list(labels)[-1])
    return candidates_df
