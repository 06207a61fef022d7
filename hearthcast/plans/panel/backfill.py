"""Backfill the panel in batches, so that an interrupted run loses at most one batch."""

import logging
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.operators.panel import Lookups
from hearthcast.sources import files
from hearthcast.sources.catalog import Sources, load_sources
from hearthcast.sources.panel_files import get_panel_table
from hearthcast.sources.schemas import TARGET
from hearthcast.sources.tables import (
    collect_distinct_years,
    read_table,
    create_small_dataframe,
)

# Each batch scans the sources for its years: smaller batches lose less work but read more data.
YEARS_PER_STEP = 20

_PROGRESS_SCHEMA = "year int, run_no int"

log = logging.getLogger(__name__)


def _read_progress_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, f"{folder}/finished_years", _PROGRESS_SCHEMA)


def read_completed_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logged years that are still in the table, with the last run that wrote each."""
    is_stored = F.col("year").isin(*get_panel_table(spark, folder).stored_years())
    logged_years = (
        _read_progress_log(spark, folder)
        .groupBy("year")
        .agg(F.max("run_no").alias("run_no"))
    )
    return logged_years.filter(is_stored)


def backfill_missing_years(
    spark: SparkSession,
    sources: Sources,
    folder: str,
    years: Sequence[int],
    years_per_step: int = YEARS_PER_STEP,
) -> list[int]:
    """Backfill any of ``years`` that are not yet complete, and return the years written.

    A year is logged only after its write succeeds, so a partially written year is reprocessed. A
    logged year that is no longer in the table is also reprocessed.
    """
    completed_years = dict(read_completed_years(spark, folder).collect())
    run_no = (
        max(
            (row.run_no for row in _read_progress_log(spark, folder).collect()),
            default=0,
        )
        + 1
    )
    missing_years = [year for year in years if year not in completed_years]

    for batch in batched(missing_years, years_per_step):
        spine = sources["avg_temperature"].filter(F.col("year").isin(*batch))
        get_panel_table(spark, folder).write_years(
            Lookups.of(sources).in_years(batch).complete(spine)
        )
        progress_df = create_small_dataframe(
            spark, [(year, run_no) for year in batch], _PROGRESS_SCHEMA
        )
        progress_df.coalesce(1).write.parquet(f"{folder}/finished_years", mode="append")
        log.info("run %d stored the years %d to %d", run_no, batch[0], batch[-1])
    return missing_years


def feature_panel_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the panel in two runs, the older half first, and return a summary per year.

    Progress is tracked in ``finished_years``, so the job can be interrupted and resumed at any
    point, and writes nothing once ``feature_panel`` is complete.
    """
    folder = files.resolve_output_folder(spark, out_dir)
    sources = load_sources(spark, data_dir)
    years = collect_distinct_years(sources["avg_temperature"])
    backfill_missing_years(spark, sources, folder, years[: len(years) // 2])
    backfill_missing_years(spark, sources, folder, years)
    table = get_panel_table(spark, folder)
    table.mark_written()

    panel = table.read()
    summary = panel.groupBy("year").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("fips").alias("n_counties"),
        F.count(TARGET).alias("n_with_target"),
        F.avg(TARGET).alias("mean_price_change"),
    )
    return read_completed_years(spark, folder).join(summary, "year")
