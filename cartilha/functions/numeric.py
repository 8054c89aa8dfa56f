"""Numeric expressions shared by the facts, profiles and metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null, so that it counts as missing everywhere."""
    return F.nanvl(_col(col), F.lit(None).cast("double"))


def round2_half_even(x: Column | str) -> Column:
    """Round a double to two decimals, halves to even, as ``rint(x*100)/100``.

    Spark's ``round`` rounds halves up and ``bround`` works on the decimal
    value, so 1/32*100 = 3.125 would give 3.13 or other surprises; scaling
    the double and using ``rint`` keeps binary-float semantics.
    """
    return F.rint(_col(x) * F.lit(100.0)) / F.lit(100.0)


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 * numerator / denominator`` rounded half-even to two decimals.

    A zero (or null) denominator gives null instead of an error or infinity.
    """
    return round2_half_even(F.try_divide(_col(numerator).cast("double") * F.lit(100.0), _col(denominator).cast("double")))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Plain double division that yields null on a zero divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def coerce_nullable_long(col: Column | str) -> Column:
    """Parse text as a whole number: '2' and '2.0' give 2; '2.5' and 'x' give null."""
    dec = _col(col).try_cast("decimal(38,10)")
    return F.when(dec == F.floor(dec), dec.try_cast("bigint"))


def threshold_flag(score: Column | str, cutoff: float) -> Column:
    """1 when ``score >= cutoff``, 0 below it, null for a null or NaN score."""
    s = nan_to_null(score)
    return F.when(s.isNull(), F.lit(None).cast("int")).otherwise((s >= F.lit(cutoff)).cast("int"))
