"""Numeric helpers shared across jobs."""

from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

Quartile = TypeVar("Quartile", Column, float)

# Differences below this are floating-point noise.
EPSILON = 1e-9
IQR_MULTIPLIER = 1.5


def snap_to_zero(value: Column) -> Column:
    """Replace values within `EPSILON` of zero, including negative zero, with exactly 0."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def nan_as_null(value: Column) -> Column:
    """Replace NaN with null in a floating-point column."""
    return F.when(~F.isnan(value), value)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate `value` to a weighted mean; null if there are no rows or the total weight is 0."""
    return F.try_divide(F.sum(value.cast("double") * weight), F.sum(weight))


def relative_change(value: Column, baseline: Column) -> Column:
    """Return the absolute relative change; null if either input is null or `baseline` is 0."""
    return F.try_divide(F.abs(value - baseline), F.abs(baseline))


def iqr_fences(q1: Quartile, q3: Quartile) -> tuple[Quartile, Quartile]:
    """Return Tukey's lower and upper fences, 1.5 * IQR beyond the quartiles."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return q1 - margin, q3 + margin


def is_outlier(value: Column, q1: Quartile, q3: Quartile) -> Column:
    """Check whether `value` is strictly outside the IQR fences; false for null."""
    return F.coalesce(~value.between(*iqr_fences(q1, q3)), F.lit(False))
