"""Retention, precision, recall and accuracy of a probability filter across a range of thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from halfstar.functions.columns import aliased_exprs
from halfstar.llm.corpus import column
from halfstar.operators.joins import lookup
from halfstar.runtime.materialize import materialize


def threshold_report(
    scores: DataFrame, labels: DataFrame, label: str = "quality", steps: int = 20
) -> DataFrame:
    """Evaluate the filter ``score >= threshold``, with one row per ``threshold`` from 0 to 1 in ``steps`` increments.

    ``n_kept`` and ``share_kept`` cover all scored rows. ``n_good`` and ``n_bad`` count the kept rows whose ``doc_id``
    is labelled 1 and 0 respectively, and determine ``precision``, ``recall`` and ``accuracy``. Use held-out labels.

    Other label values, ids with conflicting labels, and null ids are treated as unlabelled. Duplicate rows are each
    counted, null scores are ignored, and a ratio with a zero denominator is null. Rows are aggregated per step
    before the single-partition window.
    """
    if steps < 1:
        raise ValueError("a report needs at least one step")
    valid_labels = labels.select(
        "doc_id", column(label).cast("double").alias("label")
    ).where("label IN (0, 1)")
    targets = materialize(
        valid_labels.groupBy("doc_id").agg(*aliased_exprs(target="avg(label)"))
    )
    # Rounding can push score * steps across a bin boundary, so compare the score with the nearest threshold directly.
    step_cols = aliased_exprs(
        nearest=f"bigint(rint(score * {steps}))",
        step=f"nearest - int(score < nearest / {steps})",
    )
    binned_df = (
        scores.select("doc_id", "score")
        .dropna(subset="score")
        .select("doc_id", *step_cols)
        .drop("nearest")
    )
    count_exprs = dict(
        n_kept="count(1)", n_good="count_if(target = 1)", n_bad="count_if(target = 0)"
    )
    counts_df = (
        lookup(binned_df, targets, "doc_id")
        .groupBy("step")
        .agg(*aliased_exprs(**count_exprs))
    )
    all_steps = scores.sparkSession.range(steps + 1, numPartitions=1).selectExpr(
        "id AS step", *["0L"] * len(count_exprs)
    )
    by_step = (
        counts_df.union(all_steps)
        .groupBy("step")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
    )
    cumulative_df = by_step.select(
        "step",
        *(
            F.sum(name).over(Window.orderBy(desc("step"))).alias(name)
            for name in count_exprs
        ),
    )
    totals = aliased_exprs(
        scored="max(n_kept) OVER ()",
        good="max(n_good) OVER ()",
        bad="max(n_bad) OVER ()",
    )
    metrics = aliased_exprs(
        share_kept="try_divide(n_kept, scored)",
        precision="try_divide(n_good, n_good + n_bad)",
        recall="try_divide(n_good, good)",
        accuracy="try_divide(n_good + bad - n_bad, good + bad)",
    )
    return cumulative_df.select("*", *totals).select(
        *aliased_exprs(threshold=f"step / {steps}"), *count_exprs, *metrics
    )
