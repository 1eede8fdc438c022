"""Exact decimal arithmetic for fact measures.

Means in the fact tables are exact: they are computed from a decimal sum and a
count with integral division, never from a double or from Spark's decimal
``avg`` (which rounds at four extra digits before any truncation happens).
Integral division (``div``) cuts toward zero, so -1.26 truncated at one
decimal is -1.2, as a database ``TRUNC`` gives.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T



def _sum_type(scale: int) -> T.DecimalType:
    """Exact type for sums of values with ``scale`` decimals.

    Thirty digits leave room for 10^12 values of 10^12 each, and keep every
    intermediate product below Spark's 38-digit limit, so no step loses scale.
    """
    return T.DecimalType(30, scale)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _scale(digits: int) -> Column:
    return F.lit(Decimal(10) ** digits)


def _unscale(digits: int) -> Column:
    return F.lit(Decimal(1).scaleb(-digits))


def div(numerator: Column, denominator: Column) -> Column:
    """Integral division cut toward zero; NULL when either side is NULL."""
    return F.call_function("div", numerator, denominator)


def decimal_trunc(c: Column | str, digits: int, scale: int = 6) -> Column:
    """Cut a decimal with ``scale`` decimals toward zero at ``digits``: -1.26 -> -1.2."""
    x = _col(c).cast(_sum_type(scale))
    cut = div(x * _scale(digits), F.lit(1)) * _unscale(digits)
    return cut.cast(T.DecimalType(18, digits))


def truncated_quotient(total: Column, count: Column, digits: int, scale: int = 6) -> Column:
    """``total / count`` cut toward zero at ``digits`` decimals, exactly.

    ``total`` is a sum of values with at most ``scale`` decimals and ``count``
    the number of values. A NULL total (no values) gives NULL.
    """
    q = div(total.cast(_sum_type(scale)) * _scale(digits), count)
    return (q * _unscale(digits)).cast(T.DecimalType(18, digits))


def rounded_quotient(total: Column, count: Column, digits: int = 0) -> Column:
    """``total / count`` rounded half away from zero at ``digits`` decimals.

    Uses ``(2 * s + sign(s) * c) div (2 * c)`` on the scaled sum, which is exact.
    """
    s = total.cast(_sum_type(6)) * _scale(digits)
    sign = F.signum(s).cast("bigint")
    q = div(s * 2 + sign * count, count * 2)
    if digits == 0:
        return q
    return (q * _unscale(digits)).cast(T.DecimalType(18, digits))


def exact_sum(c: Column | str, scale: int = 6) -> Column:
    """Aggregate: the exact decimal sum of values with at most ``scale`` decimals."""
    return F.sum(_col(c).cast(_sum_type(scale)))


def truncated_avg(c: Column | str, digits: int, scale: int = 6) -> Column:
    """Aggregate: exact mean of the non-NULL values cut toward zero."""
    x = _col(c)
    return truncated_quotient(exact_sum(x, scale), F.count(x), digits, scale)


def rounded_avg(c: Column | str) -> Column:
    """Aggregate: exact mean rounded to an integer, halves away from zero."""
    x = _col(c)
    return rounded_quotient(exact_sum(x), F.count(x), 0).cast("int")


def true_count(c: Column | str) -> Column:
    """Aggregate: rows where a boolean is true; NULL when every value is NULL."""
    return F.sum(_col(c).cast("int")).cast("int")
