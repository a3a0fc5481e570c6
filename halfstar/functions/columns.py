"""Small helpers for building column expressions.

Long formulas, and the fifty aggregates used in cross-validation, are written as SQL strings. A SQL string
takes a single JVM call, whereas the equivalent Column expression takes several calls per operator.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr


def as_column(value: Column | str) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert ``name="SQL"`` pairs to aliased columns."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def double_sql(value: float | None) -> str:
    """Format a number as an exact SQL double literal; a bare ``4.75`` would be parsed as a decimal."""
    return "double(NULL)" if value is None else f"({float(value)!r}D)"


def double_array_sql(values: Iterable[float | None]) -> str:
    """Format numbers as a SQL array of doubles."""
    return f"array({', '.join(map(double_sql, values))})"
