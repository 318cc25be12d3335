"""Arithmetic helpers with explicit rounding and division semantics."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, scale: int = 2) -> Column:
    """Half-even rounding of the scaled double, as the cleaning step does:
    ``rint(x * 10^s) / 10^s`` (so 1.015 -> 1.01 and 0.545 -> 0.55)."""
    factor = float(10**scale)
    return F.rint(col * F.lit(factor)) / F.lit(factor)


def rounded_quotient(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` of exact numbers, rounded once, half away from zero, as
    decimal(38, scale); NULL when either is NULL or ``den`` is 0.

    Spark rounds a decimal quotient before a report could round it, which turns
    0.0049995 into 0.005 and then 0.01. Here the quotient is never formed: the
    rounded value is the whole part of (2 * 10^scale * |num| + |den|) / (2 * |den|).
    """
    above = F.abs(num).cast("decimal(38,4)") * F.lit(2 * 10**scale) + F.abs(den)
    units = F.call_function("div", above, F.nullif(F.abs(den) * F.lit(2), F.lit(0)))
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1))
    return ((units * sign).cast("decimal(30,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(38,{scale})")


def safe_divide(num: Column, den: Column, default: object = None) -> Column:
    """``num / den``; a zero or NULL denominator, or a NULL numerator, gives ``default``."""
    q = F.try_divide(num, den)
    return q if default is None else F.coalesce(q, F.lit(default))


def bucketize(col: Column, bands: Sequence[tuple[float, float, str]], default: str) -> Column:
    """Label of the first inclusive ``(low, high)`` band holding the value;
    anything else, NULL included, gets ``default``."""
    expr = None
    for low, high, label in bands:
        cond = col.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)
