"""Model promotion: decide whether a candidate should replace the current model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from halfstar.functions.metrics import count_missing, round_for_ranking, rmse
from halfstar.operators.effects import EffectModel
from halfstar.runtime.materialize import carry_over, create_parameter_table

REPORT_SCHEMA = "model string, n_train long, n_test long, n_missing long, n_common long, rmse double, in_use boolean"


def compare_models(models: Mapping[str, EffectModel], test: DataFrame) -> DataFrame:
    """Evaluate single-fit models on the same test rows and flag the one to use. The first entry is the current model.

    ``n_missing`` counts the rows that a model cannot predict. ``rmse`` covers the ``n_common`` rows that every model
    predicts, so no model is penalized for covering harder rows. The current model is replaced only by one with a
    strictly lower RMSE, ignoring floating-point noise, so it is retained if there are no common rows.
    """
    if any(len(model.fits) > 1 for model in models.values()):
        raise ValueError("each model must be a single fit")
    pred_columns = [f"_pred_{index}" for index in range(len(models))]
    predictions, materialized = test, None
    for column, model in zip(pred_columns, models.values()):
        materialized = carry_over(
            model.transform(predictions).select(
                *predictions.columns, col("pred").alias(column)
            ),
            materialized,
        )
        predictions = materialized.frame

    predicted_by_all = expr(
        " AND ".join(f"{column} IS NOT NULL" for column in pred_columns)
    )
    agg_exprs = []
    for column, model in zip(pred_columns, models.values()):
        model_rmse = rmse(model.spec.target, when(predicted_by_all, col(column)))
        metrics = struct(
            count("*"),
            count_missing(model.spec.target, column),
            count_if(predicted_by_all),
            model_rmse,
        )
        agg_exprs.append(
            struct(
                metrics.alias("figures"), round_for_ranking(model_rmse).alias("rank")
            )
        )
    scores = dict(zip(models, predictions.agg(*agg_exprs).first()))
    materialized.release()

    best_model_name = min(scores, key=lambda name: scores[name].rank or 0.0)
    report = [
        (name, model.sizes[0], *scores[name].figures, name == best_model_name)
        for name, model in models.items()
    ]
    return create_parameter_table(test.sparkSession, report, REPORT_SCHEMA)
