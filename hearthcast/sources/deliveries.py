"""Parse delivered CSV lines. Invalid lines are quarantined with a reason and never fail a job.

The parsers take ``csv_lines`` rows and return each with its typed values and a validation status in
``verdict``: ``good``, ``skipped`` (a header or blank line) or one of ``INVALID_STATUSES``. Fields
are located through the ``header`` column if present; otherwise they must match the declared schema.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.csv_fields import (
    any_non_finite,
    decimal_number,
    is_null_token,
    split_fields,
    parse_string,
    parse_integer,
)
from hearthcast.functions.keys import fips_key
from hearthcast.sources.headers import HEADER_MAPPED_COLUMNS
from hearthcast.sources.schemas import (
    CLIMATE_SOURCES,
    EVENT_COLUMNS,
    HOME_VALUE_MONTHS,
    SCHEMAS,
    month_column,
)
from hearthcast.sources.tables import cached, write_table

LINE_STATUSES = ["skipped", "good", "bad_field_count", "bad_key", "bad_number"]
INVALID_STATUSES = ["bad_header", "bad_field_count", "bad_key", "bad_number"]

LINE_COLUMNS = SCHEMAS["csv_lines"].names


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line into the array column ``fields``.

    Uses a generator (``explode``) to stop the optimizer from inlining the split expression into
    every filter that references a field.
    """
    return lines.withColumn(
        "fields", F.explode(F.array(split_fields(F.col("line_text"))))
    )


class _PositionalLayout:
    """Maps a source's columns to a line's ``fields`` by position in the declared schema."""

    def __init__(self, source: str):
        self._names = SCHEMAS[source].names

    def n_fields(self) -> Column:
        return F.lit(len(self._names))

    def field(self, name: str) -> Column:
        return F.get("fields", self._names.index(name))

    def reading(self) -> Column:
        return self.field("avg_temp_f")

    def numbers(self, names: Sequence[str]) -> Column:
        field_slice = F.slice("fields", self._names.index(names[0]) + 1, len(names))
        return F.transform(field_slice, decimal_number)

    def series(self) -> dict[str, Column]:
        values = self.numbers([month_column(month) for month in HOME_VALUE_MONTHS])
        return {"first_month": F.lit(HOME_VALUE_MONTHS.start), "monthly_values": values}

    def is_whole_or_null(self, name: str) -> Column:
        return (
            is_null_token(self.field(name))
            | parse_integer(self.field(name)).isNotNull()
        )

    def parse(
        self,
        lines: DataFrame,
        values: dict[str, Column],
        key_is_valid: Column,
        numbers: Column,
    ) -> DataFrame:
        """Add the ``values`` columns and ``verdict``.

        ``key_is_valid`` and ``numbers`` may reference the ``values`` columns by name.
        """
        status = (
            F.when(F.expr("line_no = 1 OR trim(line_text) = ''"), "skipped")
            .when(self.n_fields().isNull(), "bad_header")
            .when(F.size("fields") != self.n_fields(), "bad_field_count")
            .when(~F.coalesce(key_is_valid, F.lit(False)), "bad_key")
            .when(any_non_finite(numbers), "bad_number")
            .otherwise("good")
        )
        parsed = with_fields(lines).withColumns(values)
        return parsed.select(*LINE_COLUMNS, status.alias("verdict"), *values)


class _HeaderLayout(_PositionalLayout):
    """Maps columns to a line's ``fields`` using the ``header`` of its source file."""

    def n_fields(self) -> Column:
        return F.col("header.n_fields")

    def field(self, name: str) -> Column:
        return F.get("fields", self._position(name))

    def reading(self) -> Column:
        measure_positions = (
            F.when(F.col("source_name") == source, self._position(measure))
            for source, measure in CLIMATE_SOURCES.items()
        )
        return F.get("fields", F.coalesce(*measure_positions))

    def numbers(self, names: Sequence[str]) -> Column:
        return self._numbers_at(F.array(*map(self._position, names)))

    def series(self) -> dict[str, Column]:
        values = self._numbers_at(F.col("header.month_positions"))
        return {"first_month": F.col("header.first_month"), "monthly_values": values}

    def _position(self, name: str) -> Column:
        return F.col("header.positions")[HEADER_MAPPED_COLUMNS.index(name)]

    def _numbers_at(self, positions: Column) -> Column:
        return F.transform(
            F.transform(positions, lambda pos: F.get("fields", pos)), decimal_number
        )


def _get_layout(lines: DataFrame, source: str) -> _PositionalLayout:
    return (
        _HeaderLayout(source)
        if "header" in lines.columns
        else _PositionalLayout(source)
    )


def parse_climate(lines: DataFrame) -> DataFrame:
    """Parse the four climate sources' lines into ``fips``, ``year``, ``month`` and ``reading``."""
    layout = _get_layout(lines, "avg_temperature")
    return layout.parse(
        lines.filter(F.col("source_name").isin(*CLIMATE_SOURCES)),
        values={
            "fips": parse_integer(layout.field("fips")),
            "year": parse_integer(layout.field("year"), "int"),
            "month": parse_integer(layout.field("month"), "int"),
            "reading": decimal_number(layout.reading()),
        },
        key_is_valid=F.expr(
            "fips IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12"
        ),
        numbers=F.array("reading"),
    )


def parse_risk(lines: DataFrame) -> DataFrame:
    """Parse the county hazard lines into the fields required by the panel."""
    layout = _get_layout(lines, "risk_counties")
    return layout.parse(
        lines.filter("source_name = 'risk_counties'"),
        values={
            "oid_": parse_integer(layout.field("oid_")),
            "fips": parse_integer(layout.field("stcofips")),
            "county": parse_string(layout.field("county")),
            "event_counts": layout.numbers(EVENT_COLUMNS),
            "drgt_afreq": decimal_number(layout.field("drgt_afreq")),
            "rfld_risks": decimal_number(layout.field("rfld_risks")),
        },
        key_is_valid=F.isnotnull("oid_") & layout.is_whole_or_null("stcofips"),
        numbers=F.concat("event_counts", F.array("drgt_afreq", "rfld_risks")),
    )


def parse_home_values(lines: DataFrame) -> DataFrame:
    """Parse the home value lines, with a ``monthly_values`` array starting at ``first_month``."""
    layout = _get_layout(lines, "home_values")
    state = "statecodefips"
    county = "municipalcodefips"
    codes_are_valid = layout.is_whole_or_null(state) & layout.is_whole_or_null(county)
    return layout.parse(
        lines.filter("source_name = 'home_values'"),
        values={
            "regionid": parse_integer(layout.field("regionid")),
            "regionname": parse_string(layout.field("regionname")),
            "metro": parse_string(layout.field("metro")),
            "fips": fips_key(
                parse_integer(layout.field(state)), parse_integer(layout.field(county))
            ),
            **layout.series(),
        },
        key_is_valid=F.isnotnull("regionid") & codes_are_valid,
        numbers=F.col("monthly_values"),
    )


def parse_all(lines: DataFrame) -> DataFrame:
    """Parse and union all six sources. Columns that do not apply to a line's source are null."""
    return (
        parse_climate(lines)
        .unionByName(parse_risk(lines), allowMissingColumns=True)
        .unionByName(parse_home_values(lines), allowMissingColumns=True)
    )


def nullify_unless_invalid(parsed: DataFrame, *columns: str) -> DataFrame:
    """Set the given columns to null, except on invalid lines."""
    is_invalid = F.col("verdict").isin(INVALID_STATUSES)
    return parsed.withColumns(
        {column: F.when(is_invalid, F.col(column)) for column in columns}
    )


def write_quarantine(parsed: DataFrame, path: str) -> None:
    """Write each invalid line with its raw text, location and validation status (``reason``)."""
    invalid_lines = parsed.filter(F.col("verdict").isin(INVALID_STATUSES))
    write_table(
        invalid_lines.select(*LINE_COLUMNS, F.col("verdict").alias("reason")), path
    )


@contextmanager
def quarantined(parsed: DataFrame, path: str) -> Iterator[DataFrame]:
    """Quarantine invalid lines to ``path`` and yield all lines, cached to avoid reparsing."""
    with cached(
        nullify_unless_invalid(parsed, "file_name", "line_no", "line_text")
    ) as cached_df:
        write_quarantine(cached_df, path)
        yield cached_df


def get_valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("verdict = 'good'").drop(
        "file_name", "line_no", "line_text", "verdict"
    )
