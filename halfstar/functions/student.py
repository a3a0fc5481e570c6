"""Critical values of Student's t distribution for integer or fractional degrees of freedom."""

from __future__ import annotations

import math
import sys
from functools import cache

import numpy as np

from halfstar.functions.columns import double_sql

BISECTION_STEPS = 55
POLYNOMIAL_DEGREE = 18


def critical_value(degrees: float, level: float = 0.95) -> float:
    """Return the two-sided critical value t such that P(|T| <= t) equals ``level``."""
    if not (degrees > 0 and 0 < level < 1):
        raise ValueError("degrees must be positive, and level between 0 and 1")
    low, high = 0.0, 1.0
    while _central_probability(high, degrees) < level:
        low, high = high, 2 * high
    for _ in range(BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _central_probability(middle, degrees) < level
            else (low, middle)
        )
    return high


def critical_value_sql(degrees: str, level: float = 0.95) -> str:
    """Build SQL approximating ``critical_value`` to about eleven digits, for a column of degrees of freedom >= 1."""
    x, polynomial = f"(2 / {degrees} - 1)", "0D"
    for coefficient in reversed(_fit_log_critical_polynomial(level)):
        polynomial = f"({polynomial} * {x} + {double_sql(coefficient)})"
    return f"exp{polynomial}"


@cache
def _fit_log_critical_polynomial(level: float) -> np.ndarray:
    """Interpolate the log critical value, which is smooth in 1 / degrees, at Chebyshev nodes and return coefficients."""
    log_critical_value = np.vectorize(
        lambda x: math.log(critical_value(2 / (float(x) + 1), level))
    )
    return np.polynomial.chebyshev.cheb2poly(
        np.polynomial.chebyshev.chebinterpolate(log_critical_value, POLYNOMIAL_DEGREE)
    )


def _central_probability(t: float, degrees: float) -> float:
    """Compute P(|T| <= t) from the incomplete beta function's hypergeometric series, whose terms are all positive."""
    x = t * t / (degrees + t * t)
    a = 0.5
    b = degrees / 2
    term = math.exp(
        math.lgamma(a + b)
        - math.lgamma(a + 1)
        - math.lgamma(b)
        + a * math.log(x)
        + b * math.log1p(-x)
    )
    total = 0.0
    while term > total * sys.float_info.epsilon:
        total += term
        term *= x * (a + b) / (a + 1)
        a += 1
    return total
