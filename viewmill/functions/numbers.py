"""Numeric helpers with the null and zero handling shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_metric(metric: Column | str, scale: int = 2) -> Column:
    """Round for display using HALF_UP on the decimal representation, so 0.285 becomes 0.29."""
    return F.round(metric, scale)


def zero_if_null(metric: Column | str) -> Column:
    """Replace null with 0, preserving the column's data type."""
    return F.coalesce(metric, F.lit(0))


def total(measure: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(measure))


def mean_or_zero(measure: Column | str) -> Column:
    """Return the unweighted mean of the non-null values in a group, or 0 if there are none."""
    return zero_if_null(F.avg(measure))


def non_negative_delta(previous: Column, current: Column) -> Column:
    """Return the increase in a cumulative counter: 0 if it decreased, null if either input is null."""
    return F.when(current < previous, 0).otherwise(current - previous)


def array_median(values: Column) -> Column:
    """Return the median of a non-empty numeric array, averaging the middle two values for even lengths."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    lower = F.get(sorted_values, F.shiftright(size - 1, 1))
    upper = F.get(sorted_values, F.shiftright(size, 1))
    return (lower + upper) / 2
