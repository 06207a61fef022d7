"""Monthly time series operators: packing by year, calendar windows and gap filling.

A *packed* table has one row per county and year, with an array of twelve monthly values. Packing is
an aggregation, so it deduplicates keys map-side and shuffles a twelfth as many rows. After
deduplication, a key has at most one row per calendar month, which bounds the size of its window
partition.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthcast.functions.keys import COUNTY_MONTH, COUNTY_YEAR
from hearthcast.functions.months import (
    MONTHS_OF_YEAR,
    explode_months,
    month_index,
    year_and_month,
)
from hearthcast.functions.numbers import nan_to_null
from hearthcast.operators.relational import repartition_packed_rows


def pack_months(df: DataFrame, column: str, agg_func: str) -> DataFrame:
    """Aggregate to one row per county and year, with ``column`` as an array of twelve months.

    ``agg_func`` names the SQL aggregate applied to each month's readings. The ``months_seen``
    bitmask has bit ``m`` set if month ``m`` has a row, even if its value is null.
    """
    month_exprs = ", ".join(
        f"{agg_func}(value) FILTER (WHERE month = {m})" for m in MONTHS_OF_YEAR
    )
    return (
        df.filter("fips IS NOT NULL")
        .withColumn("value", nan_to_null(column))
        .groupBy(*COUNTY_YEAR)
        .agg(
            F.expr(f"array({month_exprs}) AS {column}"),
            F.expr("bit_or(shiftleft(1, month)) AS months_seen"),
        )
    )


def count_by_month(df: DataFrame, output_col: str) -> DataFrame:
    """Return an array of twelve monthly row counts per county and year, including null counties."""
    month_exprs = ", ".join(
        f"count(1) FILTER (WHERE month = {m})" for m in MONTHS_OF_YEAR
    )
    return df.groupBy(*COUNTY_YEAR).agg(F.expr(f"array({month_exprs}) AS {output_col}"))


def select_month_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace each packed column with its element for the row's ``month``."""
    return df.withColumns(
        {column: F.expr(f"get({column}, month - 1)") for column in columns}
    )


def unpack_months(packed_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Explode packed columns into one row per county-month in ``months_seen``."""
    months = packed_df.withColumn("month", explode_months())
    return select_month_values(
        months.filter("getbit(months_seen, month) = 1"), columns
    ).drop("months_seen")


def aggregate_county_months(df: DataFrame, column: str, agg_func: str) -> DataFrame:
    """Return one row per county-month with a value, partitioned by county for downstream windows.

    Triggers an eager count so that the number of partitions scales with the input size.
    """
    packed_df = repartition_packed_rows(
        pack_months(df, column, agg_func), "fips", df.count()
    )
    return unpack_months(packed_df, [column]).select(*COUNTY_MONTH, column).dropna()


def month_ordered_window(key: str) -> WindowSpec:
    """Return a per-key window ordered by month. Ranges count calendar months, including gaps."""
    return Window.partitionBy(key).orderBy(month_index())


def with_previous_month(df: DataFrame, key: str, column: str) -> DataFrame:
    """Add ``previous_value`` from the preceding calendar month, or null if that month is absent."""
    preceding_month = month_ordered_window(key).rangeBetween(-1, -1)
    return df.withColumn("previous_value", F.first(column).over(preceding_month))


def fill_month_gaps(df: DataFrame, key: str, column: str) -> DataFrame:
    """Add a row with a null value for each missing month between a key's first and last."""
    next_month = F.lead(month_index()).over(month_ordered_window(key))
    spans = df.withColumn("_until", F.coalesce(next_month - 1, month_index()))
    months = spans.select(
        key, column, F.posexplode(F.sequence(month_index(), "_until"))
    )
    return months.select(
        key,
        *year_and_month(F.col("col")),
        F.when(F.col("pos") == 0, F.col(column)).alias(column),
    )
