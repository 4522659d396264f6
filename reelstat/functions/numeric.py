"""Ratios that stay NULL instead of failing on a zero divisor."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator, F.lit(0)).cast("double"))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """sum(value * weight) / sum(weight) as an aggregate; NULL on zero weight."""
    v = F.col(value) if isinstance(value, str) else value
    w = F.col(weight) if isinstance(weight, str) else weight
    return safe_ratio(F.sum(v * w), F.sum(w))


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """100 * part / whole rounded half-even to ``places``; NULL when whole is 0."""
    return F.bround(F.lit(100.0) * safe_ratio(part, whole), places)
