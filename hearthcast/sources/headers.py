"""Resolve column positions from each delivered CSV file's header to handle schema drift.

Publishers reorder, add and drop columns, and the home value file gains a column every month.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.csv_fields import split_fields
from hearthcast.functions.months import month_index_from_date
from hearthcast.sources.schemas import CLIMATE_SOURCES, EVENT_COLUMNS
from hearthcast.sources.tables import materialize

FILE_KEY = ["source_name", "file_name"]

# A file is rejected if it is missing any of its source's required columns.
_REQUIRED_COLUMNS = {
    **{
        source: ["fips", "year", "month", measure]
        for source, measure in CLIMATE_SOURCES.items()
    },
    "risk_counties": ["oid_", "stcofips", *EVENT_COLUMNS, "drgt_afreq", "rfld_risks"],
    "home_values": ["regionid", "statecodefips", "municipalcodefips"],
}

# All columns read by the parsers, in the same order as ``header.positions``.
HEADER_MAPPED_COLUMNS = sorted(
    {"county", "regionname", "metro"}.union(*_REQUIRED_COLUMNS.values())
)


def _parse_month_index(name: Column) -> Column:
    """Parse a month-end name (``2026-03-31`` or ``v_2026_03_31``) to a month index, else null."""
    iso_name = F.regexp_replace(name, r"\Av_(\d{4})_(\d\d)_(\d\d)\z", "$1-$2-$3")
    date = F.when(iso_name.rlike(r"\A\d{4}-\d\d-\d\d\z"), iso_name.try_cast("date"))
    return F.when(date == F.last_day(date), month_index_from_date(date))


def _find_positions(values: Column, array_col: str) -> Column:
    """Return the first zero-based index of each value in ``array_col``, or -1 if it is absent."""
    return F.transform(
        values, lambda value: (F.array_position(array_col, value) - 1).cast("int")
    )


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``n_lines``, ``missing_columns`` and parsed ``header``.

    ``header`` comes from the first line with ``line_no`` 1. It is null if there is no such line or
    a required column is missing. Its month range is contiguous, from the earliest month column to
    the latest.
    """
    # Pre-aggregate the counts so that the slower min_by over line text processes few rows.
    header_cols = (
        F.when(F.col("line_no") == 1, lines[c]).alias(c)
        for c in ("line_id", "line_text")
    )
    by_file = lines.groupBy(*FILE_KEY, *header_cols).count().groupBy(*FILE_KEY)
    header_df = by_file.agg(
        F.expr("min_by(line_text, line_id) AS text"), F.expr("sum(count) AS n_lines")
    )
    names_df = header_df.withColumn(
        "names", split_fields(F.lower(F.coalesce("text", F.lit(""))))
    )
    months_df = names_df.withColumn("months", F.transform("names", _parse_month_index))

    required = (
        F.when(F.col("source_name") == name, F.lit(_REQUIRED_COLUMNS[name]))
        for name in _REQUIRED_COLUMNS
    )
    missing = F.array_except(F.coalesce(*required), "names")
    first_month, last_month = (
        F.expr(f"nvl(array_{agg}(months), 0)") for agg in ("min", "max")
    )
    header = F.struct(
        F.size("names").alias("n_fields"),
        _find_positions(F.lit(HEADER_MAPPED_COLUMNS), "names").alias("positions"),
        first_month.alias("first_month"),
        _find_positions(F.sequence(first_month, last_month), "months").alias(
            "month_positions"
        ),
    )
    return materialize(
        months_df.select(
            *FILE_KEY,
            "n_lines",
            missing.alias("missing_columns"),
            F.when(F.size(missing) == 0, header).alias("header"),
        )
    )


def with_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each line to its file's ``header``.

    The headers are materialized, so Spark knows their size and broadcasts them when small enough.
    """
    return lines.join(headers.select(*FILE_KEY, "header"), FILE_KEY).select(
        *lines.columns, "header"
    )
