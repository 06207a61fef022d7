"""Jobs that ingest a CSV delivery into typed tables and write invalid lines to ``quarantine``."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.operators.hazards import build_hazard_features
from hearthcast.operators.panel import Lookups
from hearthcast.operators.prices import select_county_series, values_since
from hearthcast.sources import deliveries, files
from hearthcast.sources.deliveries import INVALID_STATUSES, get_valid_lines, quarantined
from hearthcast.sources.headers import parse_file_headers, with_headers
from hearthcast.sources.lines import has_declared_layout, read_delivery, read_lines
from hearthcast.sources.panel_files import get_panel_table
from hearthcast.sources.schemas import (
    CLIMATE_SOURCES,
    EVENT_COLUMNS,
    HOME_VALUE_MONTHS,
    PANEL_SOURCES,
)
from hearthcast.sources.tables import read_table, write_partitioned, write_table

log = logging.getLogger(__name__)


def climate_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the four climate sources into ``climate_readings``, partitioned by source.

    A valid line has five fields, an integer county key, year and month, and a numeric or null
    reading. Duplicate and implausible readings are kept so the audits can report them.
    """
    folder = files.resolve_output_folder(spark, out_dir)
    parsed = deliveries.parse_climate(read_delivery(spark, data_dir))
    with quarantined(parsed, f"{folder}/quarantine/climate_lines") as lines:
        readings = get_valid_lines(lines)
        write_partitioned(readings, f"{folder}/climate_readings", "source_name")
    return read_table(spark, f"{folder}/climate_readings", readings.schema)


def home_values_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse wide-format home-value lines into ``home_value_series``, one monthly array per line.

    A valid line has all declared fields, an integer region id, integer or null codes, and a numeric
    or null value for every month. Each array starts at January 2000.
    """
    folder = files.resolve_output_folder(spark, out_dir)
    parsed = deliveries.parse_home_values(read_delivery(spark, data_dir))
    with quarantined(parsed, f"{folder}/quarantine/home_value_lines") as lines:
        aligned = {"monthly_values": values_since(HOME_VALUE_MONTHS.start)}
        series = (
            get_valid_lines(lines)
            .withColumns(aligned)
            .drop("source_name", "first_month")
        )
        return write_table(series, f"{folder}/home_value_series")


def risk_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the county hazard lines into ``county_risks``, with the fields the panel needs.

    A valid line has all declared fields, an integer row id, an integer or null county key, and a
    numeric or null value for every event count and both scores.
    """
    folder = files.resolve_output_folder(spark, out_dir)
    parsed = deliveries.parse_risk(read_delivery(spark, data_dir))
    with quarantined(parsed, f"{folder}/quarantine/risk_lines") as lines:
        return write_table(
            get_valid_lines(lines).drop("source_name"), f"{folder}/county_risks"
        )


def _build_panel_from_lines(valid_lines: DataFrame) -> DataFrame:
    """Build the panel from valid lines, keeping the last delivered line for each duplicate id."""

    def filter_by_source(source: str) -> DataFrame:
        return valid_lines.filter(F.col("source_name") == source)

    climate = {
        source: filter_by_source(source).withColumnRenamed("reading", measure)
        for source, measure in CLIMATE_SOURCES.items()
    }
    risks = filter_by_source("risk_counties").selectExpr(
        "*",
        "fips AS stcofips",
        *(
            f"event_counts[{position}] AS {name}"
            for position, name in enumerate(EVENT_COLUMNS)
        ),
    )
    series = filter_by_source("home_values").select(
        "line_id", "regionid", "fips", "monthly_values", "first_month"
    )
    lookups = replace(
        Lookups.of(climate),
        hazards=build_hazard_features(risks, newest=F.struct("oid_", "line_id")),
        series=select_county_series(series, order=["regionid", "line_id"]).drop(
            "line_id"
        ),
    )
    return lookups.complete(climate["avg_temperature"], "line_id")


def _write_panel(lines: DataFrame, folder: str) -> DataFrame:
    spark = lines.sparkSession
    table = get_panel_table(spark, folder, "delivered_panel")
    with quarantined(
        deliveries.parse_all(lines), f"{folder}/quarantine/csv_lines"
    ) as parsed:
        line_counts = parsed.groupBy("source_name").agg(
            F.count_if(F.col("verdict") == "good"),
            F.count_if(F.col("verdict").isin(INVALID_STATUSES)),
        )
        source_stats = {
            name: {"good_lines": 0, "bad_lines": 0} for name in PANEL_SOURCES
        }
        for name, n_valid, n_invalid in line_counts.collect():
            source_stats[name] = {"good_lines": n_valid, "bad_lines": n_invalid}
            if n_invalid > n_valid:
                log.warning(
                    "%s has %d bad lines and only %d good ones",
                    name,
                    n_invalid,
                    n_valid,
                )
        table.write(_build_panel_from_lines(get_valid_lines(parsed)))

    report = {
        "total_rows": source_stats["avg_temperature"]["good_lines"],
        "sources": source_stats,
    }
    files.write_json(spark, f"{folder}/delivered_panel_report.json", report)
    log.info("stored %d panel rows in %s", report["total_rows"], table.path)
    return table.read()


def _write_panel_by_header(lines: DataFrame, folder: str) -> DataFrame:
    headers = parse_file_headers(lines)
    rejected = write_table(
        headers.filter("header IS NULL").drop("header"), f"{folder}/refused_files"
    )
    if n_rejected := rejected.count():
        log.warning(
            "%d files lack required columns; see %s/refused_files", n_rejected, folder
        )
    return _write_panel(with_headers(lines, headers), folder)


def feature_panel_from_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write the panel from the six sources' raw CSV lines, quarantining invalid lines.

    Writes ``delivered_panel``, partitioned by year; each row records its source line id.
    ``delivered_panel_report.json`` holds the row count and valid/invalid line counts per source.
    If ``csv_lines`` is absent, reads the folder's CSV files as ``feature_panel_by_header`` does.
    """
    write_fn = (
        _write_panel if has_declared_layout(spark, data_dir) else _write_panel_by_header
    )
    return write_fn(
        read_lines(spark, data_dir, "csv_lines"),
        files.resolve_output_folder(spark, out_dir),
    )


def feature_panel_by_header(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write the panel from CSV deliveries with schema drift.

    Reads ``csv_releases``, falling back to the folder's CSV files. Columns are resolved from each
    file's header regardless of case or order, and every month column in a home-value file is
    ingested. Files missing required columns are rejected and listed in ``refused_files`` with the
    missing columns. Other outputs match ``feature_panel_from_csv``.
    """
    lines = read_lines(spark, data_dir, "csv_releases")
    return _write_panel_by_header(lines, files.resolve_output_folder(spark, out_dir))
