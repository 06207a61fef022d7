"""Calendar arithmetic on a month index: the number of months since January of year 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS_OF_YEAR = range(1, 13)

_SECONDS_PER_DAY = 86_400


def explode_months() -> Column:
    """Explode each row into one row per month, 1 to 12."""
    return F.expr("explode(sequence(1, 12))")


def month_index() -> Column:
    """Compute the month index from the ``year`` and ``month`` columns."""
    return F.expr("year * 12L + month - 1")


def month_index_from_date(date: Column | str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def year_and_month(index: Column) -> list[Column]:
    """Convert a month index to ``year`` and ``month`` columns."""
    year = F.floor(index / 12)
    month = F.pmod(index, 12) + 1
    return [year.cast("int").alias("year"), month.cast("int").alias("month")]


def month_start(index: Column) -> Column:
    return F.make_date(*year_and_month(index), F.lit(1))


def month_end(index: Column) -> Column:
    return F.last_day(month_start(index))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
