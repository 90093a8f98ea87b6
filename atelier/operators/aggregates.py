"""Aggregate helpers shared by the gold tables and the measures."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def dec(value: str) -> Column:
    """An exact decimal literal, so that money stays in decimal arithmetic."""
    return F.lit(Decimal(value))


def exact_mean(c: Column, scale: int = 0) -> Column:
    """Mean of non-NULL values as an exact decimal quotient (sum / count).

    Spark's ``avg`` on decimals rounds to scale + 4 before any later rounding;
    dividing the exact sum by the count keeps enough digits for a final
    half-up rounding to match the true mean.
    """
    return F.try_divide(F.sum(c).cast(f"decimal(28,{scale})"), F.count(c).cast("decimal(20,0)"))


def exact_ratio_pct(numerator: Column, denominator: Column) -> Column:
    """numerator × 100 / denominator in decimal arithmetic; NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("decimal(18,0)") * dec("100"), denominator.cast("decimal(18,0)"))


def div0(a: Column, b: Column) -> Column:
    """a / b as a double, or 0 when b is 0 or NULL (fractions, not percentages)."""
    return F.when(b.isNull() | (b == 0), F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def exact_double_mean(c: Column, places: int) -> Column:
    """Mean of doubles rounded half up to ``places``, computed on their decimal values.

    Averaging doubles depends on summation order, so a mean that lands exactly
    on a rounding boundary could round either way from run to run; summing the
    values as decimals makes the rounding exact and repeatable.
    """
    mean = F.try_divide(F.sum(c.cast("decimal(38,10)")), F.count(c).cast("decimal(20,0)"))
    return F.round(mean, places).cast("double")
