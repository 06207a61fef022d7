"""Row-wise arithmetic that treats NaN as missing and does not fail in ANSI mode."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None))


def has_value(value: Column | str) -> Column:
    """Return true if the value is neither null nor NaN."""
    return F.isnotnull(value) & ~F.isnan(value)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change, or null if either value is missing or ``previous`` is 0."""
    return nan_to_null(F.try_divide(current - previous, previous) * 100)


def truncated_sum(columns: Sequence[str]) -> Column:
    """Sum the columns in order, treating missing values as 0, and truncate to an integer."""
    sum_expr = " + ".join(f"coalesce(nanvl(`{column}`, 0D), 0D)" for column in columns)
    return F.expr(sum_expr).try_cast("int")


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Conditions must not be null."""
    return sum(condition.cast("int") for condition in conditions)
