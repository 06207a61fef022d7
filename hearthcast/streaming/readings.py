"""Streaming jobs for average-temperature rows. Lookups are pruned to the years in each batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.keys import COUNTY_MONTH, COUNTY_YEAR
from hearthcast.functions.months import MONTHS_OF_YEAR
from hearthcast.model.checkpoints import latest_checkpoint
from hearthcast.model.scoring import score
from hearthcast.operators.panel import select_spine_columns
from hearthcast.plans.inputs import load_checkpoints
from hearthcast.sources import files
from hearthcast.sources.batch_tables import BatchTable
from hearthcast.sources.panel_files import get_streamed_panel_table
from hearthcast.sources.schemas import TARGET
from hearthcast.sources.tables import read_table, write_table
from hearthcast.streaming.batches import (
    Pace,
    update_running_totals,
    open_source_stream,
    run_foreach_batch,
)
from hearthcast.streaming.lookups import load_cached_panel_lookups

_TEMPERATURE_TOTALS_SCHEMA = (
    "fips bigint, year int, month int, n_rows bigint, n_readings bigint, total_f double, "
    "lowest_temp_f double, highest_temp_f double"
)
_TEMPERATURE_AGGREGATES = {
    "n_rows": "count(*)",
    "n_readings": "count(avg_temp_f)",
    "total_f": "sum(avg_temp_f)",
    "lowest_temp_f": "min(avg_temp_f)",
    "highest_temp_f": "max(avg_temp_f)",
}
_MONTHLY_ERRORS_SCHEMA = (
    "year int, month int, n_scored bigint, mean_prediction double, "
    "n_labelled bigint, bias double, rmse double"
)


def stream_feature_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Pace = Pace(),
) -> DataFrame:
    """Append to the stored feature panel as average-temperature rows arrive.

    ``streamed_panel`` is partitioned by batch and year; a replayed batch overwrites its own rows.
    """
    table = get_streamed_panel_table(spark, files.resolve_output_folder(spark, out_dir))
    lookups = load_cached_panel_lookups(spark, data_dir, f"{table.path}_lookups")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Skip the shuffle: after the join, rows are evenly distributed and at their widest.
        table.add(lookups.complete_in_own_years(batch_df), batch_id, gather_years=False)

    run_foreach_batch(
        open_source_stream(spark, data_dir, "avg_temperature", options),
        write_batch,
        table.path,
        options,
        table,
    )
    return table.read()


def _aggregate_batch_totals(batch_df: DataFrame) -> DataFrame:
    """Compute county-month totals, aggregating by county-year for a twelfth as many groups."""

    def build_month_totals(month: int) -> Column:
        agg_exprs = (
            f"{agg_sql} FILTER (WHERE month = {month}) AS {c}"
            for c, agg_sql in _TEMPERATURE_AGGREGATES.items()
        )
        return F.struct(F.lit(month).alias("month"), *map(F.expr, agg_exprs))

    readings_df = select_spine_columns(batch_df).filter("fips IS NOT NULL")
    monthly_totals = F.array(*map(build_month_totals, MONTHS_OF_YEAR)).alias("months")
    county_year_df = readings_df.groupBy(*COUNTY_YEAR).agg(monthly_totals)
    return county_year_df.select(*COUNTY_YEAR, F.inline("months")).filter("n_rows > 0")


def get_temperature_totals_table(spark: SparkSession, base_dir: str) -> BatchTable:
    def merge_partial_totals(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*COUNTY_MONTH).agg(
            *(
                F.sum(column).alias(column)
                for column in ["n_rows", "n_readings", "total_f"]
            ),
            F.min("lowest_temp_f").alias("lowest_temp_f"),
            F.max("highest_temp_f").alias("highest_temp_f"),
        )

    return BatchTable(
        spark,
        f"{base_dir}/temperature_totals",
        _TEMPERATURE_TOTALS_SCHEMA,
        merge_partial_totals,
    )


def stream_county_temperature(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Pace = Pace(),
) -> DataFrame:
    """Maintain running temperature statistics per county-month in ``temperature_totals``.

    Each batch writes only its partial aggregates, which are merged on read.
    """
    table = get_temperature_totals_table(
        spark, files.resolve_output_folder(spark, out_dir)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(_aggregate_batch_totals(batch_df), batch_id)

    run_foreach_batch(
        open_source_stream(spark, data_dir, "avg_temperature", options),
        write_batch,
        table.path,
        options,
        table,
    )
    return table.read().selectExpr(
        *COUNTY_MONTH,
        "n_rows",
        "n_rows - n_readings AS n_missing",
        "try_divide(total_f, n_readings) AS mean_temp_f",
        "lowest_temp_f",
        "highest_temp_f",
    )


def _aggregate_error_sums(scored_df: DataFrame) -> DataFrame:
    residual = F.col("prediction") - F.col(TARGET)
    return scored_df.groupBy("year", "month").agg(
        F.count("*").alias("n_scored"),
        F.sum("prediction").alias("predictions"),
        F.count(TARGET).alias("n_labelled"),
        F.sum(residual).alias("residuals"),
        F.sum(residual * residual).alias("squared_residuals"),
    )


def _compute_monthly_errors(sums_df: DataFrame) -> DataFrame:
    return sums_df.selectExpr(
        "year",
        "month",
        "n_scored",
        "predictions / n_scored AS mean_prediction",
        "n_labelled",
        "try_divide(residuals, n_labelled) AS bias",
        "sqrt(try_divide(squared_residuals, n_labelled)) AS rmse",
    )


def stream_score_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Pace = Pace(),
    model: str | None = None,
) -> DataFrame:
    """Score incoming rows with the latest model checkpoint and update ``monthly_errors``.

    The table has one row per calendar month, and late readings are always included. ``bias`` and
    ``rmse`` cover only the rows that have a price change.
    """
    path = f"{files.resolve_output_folder(spark, out_dir)}/monthly_errors"
    checkpoint = latest_checkpoint(load_checkpoints(spark, data_dir, model))
    lookups = load_cached_panel_lookups(spark, data_dir, f"{path}_lookups")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sums_df = _aggregate_error_sums(
            score(lookups.complete_in_own_years(batch_df), checkpoint)
        )
        totals_df = update_running_totals(
            sums_df, ["year", "month"], batch_id, f"{path}_totals"
        )
        write_table(_compute_monthly_errors(totals_df), path)

    run_foreach_batch(
        open_source_stream(spark, data_dir, "avg_temperature", options),
        write_batch,
        path,
        options,
    )
    return read_table(spark, path, _MONTHLY_ERRORS_SCHEMA)
