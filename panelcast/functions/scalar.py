"""Column expressions shared by the feature operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Divisions use ``try_divide``: a zero or missing divisor gives
NULL instead of infinity, and does not raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKS_PER_YEAR = 52


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; everything else passes through."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def log_value(c) -> Column:
    """ln(1 + x); NULL for NULL input (and for x <= -1)."""
    return F.log1p(col_of(c))


def inverse_log(c) -> Column:
    """exp(x) - 1, the inverse of :func:`log_value`."""
    return F.expm1(col_of(c))


def seasonal_index(week="week", period: int = WEEKS_PER_YEAR) -> Column:
    """Week-of-year slot ``week mod 52`` in 0..51; week 52 maps to 0. Not a calendar week."""
    return F.pmod(col_of(week), F.lit(period)).cast("int")


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator, NULL when either is NULL or the denominator is 0."""
    return F.try_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double"))


def relative_discount(checkout="checkout_price", base="base_price") -> Column:
    """(checkout - base) / base: negative for a markdown, NULL for a zero or missing base."""
    return safe_ratio(col_of(checkout) - col_of(base), base)


def rmse_of(actual, predicted) -> Column:
    """Root mean squared error aggregate over rows where both sides are non-null."""
    a, p = col_of(actual), col_of(predicted)
    err = F.when(a.isNotNull() & p.isNotNull(), F.pow(a - p, 2))
    return F.sqrt(F.avg(err))
