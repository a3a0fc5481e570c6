"""Aggregate expressions for fitting models and evaluating predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, sqrt, struct, when

from halfstar.functions.columns import as_column

# Scores are ranked at this precision so that floating-point summation order cannot break ties.
RANKING_DECIMALS = 9


def regularized_mean(value: Column | str, penalty: float) -> Column:
    """Return the mean shrunk toward zero by ``penalty`` zero-valued pseudo-observations."""
    return F.sum(value) / (count(value) + float(penalty))


def rmse(actual: Column | str, predicted: Column | str) -> Column:
    """Return the root mean squared error over rows that have a prediction."""
    error = as_column(predicted) - as_column(actual)
    return sqrt(avg(error * error))


def count_missing(actual: Column | str, predicted: Column | str) -> Column:
    """Count rows that have an actual value but no prediction."""
    return count_if(as_column(actual).isNotNull() & as_column(predicted).isNull())


def strict_rmse(actual: Column | str, predicted: Column | str) -> Column:
    """Return the RMSE, or null if any prediction is missing, since skipping hard rows would understate the error."""
    return when(count_missing(actual, predicted) == 0, rmse(actual, predicted))


def lowest(score_col: str, *param_cols: str) -> Column:
    """Return a struct of the lowest non-null score and its parameters, breaking ties by the smallest parameters."""
    return F.min(when(col(score_col).isNotNull(), struct(score_col, *param_cols)))


def round_for_ranking(score: Column | str) -> Column:
    """Round a score to remove floating-point noise before ranking."""
    return F.round(score, RANKING_DECIMALS)
