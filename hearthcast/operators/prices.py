"""Home values and their month-over-month change.

The hundreds of month columns are packed into one array right after the scan. A *series* is a row
with that array, ``monthly_values``, and the index of its first month, ``first_month``. Query plans
stay small regardless of the number of months, and exploding a series needs no shuffle.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.keys import fips_key
from hearthcast.functions.months import year_and_month
from hearthcast.functions.numbers import nan_to_null, percent_change
from hearthcast.operators.relational import get_latest_rows
from hearthcast.sources.schemas import SchemaError, parse_column_month


def parse_month_columns(columns: Sequence[str]) -> dict[int, str]:
    """Map month indexes to column names in chronological order. Raise on gaps or duplicates."""
    months = sorted(
        (index, name)
        for name in columns
        if (index := parse_column_month(name)) is not None
    )
    if not months:
        raise SchemaError("home values have no month columns")
    for (prev_index, prev_name), (next_index, next_name) in pairwise(months):
        if next_index != prev_index + 1:
            raise SchemaError(f"{prev_name} and {next_name} are not consecutive months")
    return dict(months)


def region_fips() -> Column:
    return fips_key("statecodefips", "municipalcodefips").alias("fips")


def build_region_series(home_values: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one series per market region, with ``regionid``, ``fips`` and any ``extra_cols``."""
    month_cols = parse_month_columns(home_values.columns)
    return home_values.select(
        "regionid",
        region_fips(),
        *extra_cols,
        F.lit(min(month_cols)).alias("first_month"),
        F.expr(f"array({', '.join(month_cols.values())})").alias("monthly_values"),
    )


def select_county_series(
    series: DataFrame, order: Sequence[str] = ("regionid",)
) -> DataFrame:
    """Deduplicate to one series per county, keeping the greatest by ``order``."""
    return get_latest_rows(series.filter("fips IS NOT NULL"), ["fips"], order)


def value_at(index: Column) -> Column:
    """Return the series value at a month index, or null if it is out of range."""
    return nan_to_null(
        F.get("monthly_values", (index - F.col("first_month")).try_cast("int"))
    )


def values_since(start_month: int) -> Column:
    """Return values from ``start_month`` on, left-padded with nulls if the series starts later."""
    offset = F.col("first_month") - start_month
    sliced = F.slice(
        "monthly_values", F.greatest(1 - offset, F.lit(1)), F.size("monthly_values")
    )
    return F.concat(F.array_repeat(F.lit(None).cast("double"), offset), sliced)


def change_at(index: Column) -> Column:
    """Return the month-over-month percent change at a month index."""
    return percent_change(value_at(index), value_at(index - 1))


def slice_to_year(series: DataFrame) -> DataFrame:
    """Slice each series to the 13 values needed to compute the changes in the row's ``year``."""
    offset = (
        "int(least(greatest(year * 12L - 1 - first_month, 0), size(monthly_values)))"
    )
    return series.withColumns(
        {
            "first_month": F.expr(f"first_month + {offset}"),
            "monthly_values": F.expr(f"slice(monthly_values, {offset} + 1, 13)"),
        }
    )


def split_series_by_year(series: DataFrame) -> DataFrame:
    """Split each series into one slice per ``year`` whose changes depend on its values."""
    years = F.expr(
        "sequence(first_month DIV 12, (first_month + size(monthly_values)) DIV 12)"
    )
    return slice_to_year(series.withColumn("year", F.explode(years.cast("array<int>"))))


def join_series(
    df: DataFrame, series: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join series to ``df`` on ``key``, and also on ``year`` if the series are split by year.

    The hint forces a sort-merge join. Spark estimates an array at the size of one element, so it
    would otherwise collect all series on the driver to broadcast them.
    """
    join_keys = [key, "year"] if "year" in series.columns else [key]
    return df.join(series.hint("merge"), join_keys, how)


def explode_monthly_values(series: DataFrame, *id_cols: str) -> DataFrame:
    """Explode each series into one ``home_value`` row per month, including missing values."""
    exploded = series.select(*id_cols, "first_month", F.posexplode("monthly_values"))
    return exploded.select(
        *id_cols,
        *year_and_month(F.expr("first_month + pos")),
        nan_to_null("col").alias("home_value"),
    )


def explode_monthly_changes(series: DataFrame, *id_cols: str) -> DataFrame:
    """Explode each series into one ``price_change`` per month after the first, including nulls."""
    value_pairs = F.arrays_zip(
        F.expr("slice(monthly_values, 1, size(monthly_values) - 1)").alias("previous"),
        F.expr("slice(monthly_values, 2, size(monthly_values) - 1)").alias("current"),
    )
    exploded = series.select(*id_cols, "first_month", F.posexplode(value_pairs))
    return exploded.select(
        *id_cols,
        *year_and_month(F.expr("first_month + pos + 1")),
        percent_change(F.col("col.current"), F.col("col.previous")).alias(
            "price_change"
        ),
    )


def explode_non_null_changes(series: DataFrame, *id_cols: str) -> DataFrame:
    """Like ``explode_monthly_changes``, but drop rows with a null ``price_change``."""
    return explode_monthly_changes(series, *id_cols).filter("price_change IS NOT NULL")


def compute_county_price_changes(home_values: DataFrame) -> DataFrame:
    """Return the non-null price changes of every county, one row per county-month."""
    return explode_non_null_changes(
        select_county_series(build_region_series(home_values)), "fips"
    )
