"""Streaming jobs for the two update feeds, which have late, duplicate and out-of-order rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.keys import COUNTY_MONTH
from hearthcast.functions.months import month_index, month_index_from_date, to_utc_date
from hearthcast.functions.numbers import count_true, has_value
from hearthcast.operators import revisions
from hearthcast.operators.revisions import PRICE_INPUTS, REGION_MONTH, revisable_schema
from hearthcast.sources import files
from hearthcast.sources.batch_tables import BatchTable
from hearthcast.sources.schemas import MEASURES
from hearthcast.sources.tables import collect_distinct_years, read_table, write_table
from hearthcast.streaming.batches import (
    Pace,
    update_running_totals,
    open_source_stream,
    run_foreach_batch,
)
from hearthcast.streaming.lookups import load_cached_region_years

# An update for the month before its issue date is on time; anything older is backdated.
_EXPECTED_LAG_MONTHS = 1

_ASSEMBLED_SCHEMA = f"fips bigint, year int, month int, {revisable_schema(MEASURES)}"
_RESTATED_SCHEMA = f"regionid bigint, year int, month int, {revisable_schema(PRICE_INPUTS)}, price_change double"
_SEEN_UPDATES_SCHEMA = (
    "update_id bigint, issue_day date, year int, measure string, age_months int, "
    "is_withdrawn boolean, has_no_county boolean"
)
_REPORT_SCHEMA = (
    "issue_day date, measure string, n_updates bigint, n_withdrawn bigint, n_no_county bigint, "
    "n_backdated bigint, max_age_months int"
)


def get_assembled_climate_table(spark: SparkSession, base_dir: str) -> BatchTable:
    get_latest_versions = partial(
        revisions.newest_versions, keys=COUNTY_MONTH, columns=MEASURES
    )
    return BatchTable(
        spark, f"{base_dir}/assembled_climate", _ASSEMBLED_SCHEMA, get_latest_versions
    )


def stream_climate_assembly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Pace = Pace(),
) -> DataFrame:
    """Assemble county-month climate rows from measures that arrive separately and get revised.

    Maintains ``assembled_climate`` and writes rejected updates to ``quarantine``. Each batch
    appends versioned values, so an older update never overwrites a newer one.
    """
    base_dir = files.resolve_output_folder(spark, out_dir)
    table = get_assembled_climate_table(spark, base_dir)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_path = (
            f"{base_dir}/quarantine/streamed_climate_updates/batch={batch_id}"
        )
        write_table(revisions.get_rejected_climate_updates(batch_df), quarantine_path)
        table.add(revisions.get_latest_climate(batch_df), batch_id)

    run_foreach_batch(
        open_source_stream(spark, data_dir, "climate_updates", options),
        write_batch,
        table.path,
        options,
        table,
    )
    return table.read().select(
        *COUNTY_MONTH,
        *MEASURES,
        count_true(map(revisions.is_revised, MEASURES)).alias("n_measures"),
        (count_true(map(F.isnull, MEASURES)) == 0).alias("is_complete"),
    )


def get_restated_changes_table(spark: SparkSession, base_dir: str) -> BatchTable:
    def get_latest_price_changes(df: DataFrame) -> DataFrame:
        inputs_df = revisions.newest_versions(df, REGION_MONTH, PRICE_INPUTS)
        return revisions.with_price_change(inputs_df)

    return BatchTable(
        spark,
        f"{base_dir}/restated_changes",
        _RESTATED_SCHEMA,
        get_latest_price_changes,
    )


def stream_price_change(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Pace = Pace(),
) -> DataFrame:
    """Update ``restated_changes`` as home values arrive, also restating the following month.

    Each month uses its latest update, falling back to ``home_values`` if it has none.
    """
    table = get_restated_changes_table(
        spark, files.resolve_output_folder(spark, out_dir)
    )
    series_df = load_cached_region_years(spark, data_dir, f"{table.path}_lookups")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_years_df = batch_df.selectExpr(
            "explode(array(year(month_end), year(month_end + 1))) AS year"
        )
        pruned_series_df = series_df.filter(
            F.col("year").isin(collect_distinct_years(affected_years_df))
        )
        inputs_df = revisions.get_restated_price_inputs(batch_df, pruned_series_df)
        table.add(revisions.with_price_change(inputs_df), batch_id)

    run_foreach_batch(
        open_source_stream(spark, data_dir, "home_value_updates", options),
        write_batch,
        table.path,
        options,
        table,
    )
    return table.read().select(*REGION_MONTH, *PRICE_INPUTS, "price_change")


def _deduplicate_updates(batch_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Deduplicate the batch's updates and drop those seen in earlier batches.

    Partial aggregation removes duplicates before the shuffle. Duplicates share an issue day, so
    the lookup is limited to the days in the batch.
    """
    issue_day = to_utc_date("issued_at")
    updates_df = batch_df.select(
        "update_id",
        issue_day.alias("issue_day"),
        F.year(issue_day).alias("year"),
        "measure",
        (month_index_from_date(issue_day) - month_index())
        .cast("int")
        .alias("age_months"),
        (~has_value("reading")).alias("is_withdrawn"),
        F.isnull("fips").alias("has_no_county"),
    )
    days = [
        row.issue_day for row in updates_df.select("issue_day").distinct().collect()
    ]
    years = {day.year for day in days}
    pruned_seen_df = seen_df.filter(
        F.col("year").isin(years) & F.col("issue_day").isin(days)
    )
    return updates_df.distinct().join(pruned_seen_df, "update_id", "left_anti")


def _build_feed_report(totals_df: DataFrame) -> DataFrame:
    backdated_count = F.when(
        F.col("age_months") > _EXPECTED_LAG_MONTHS, F.col("n_updates")
    ).otherwise(0)
    return totals_df.groupBy("issue_day", "measure").agg(
        *(
            F.sum(column).alias(column)
            for column in ("n_updates", "n_withdrawn", "n_no_county")
        ),
        F.sum(backdated_count).alias("n_backdated"),
        F.max("age_months").alias("max_age_months"),
    )


def stream_update_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Pace = Pace(),
) -> DataFrame:
    """Report daily climate feed metrics: volume, withdrawals and revision age.

    Maintains ``feed_report``. Each update is counted once, on its issue day, with the
    deduplication state kept in ``counted_updates``.
    """
    base_dir = files.resolve_output_folder(spark, out_dir)
    path = f"{base_dir}/feed_report"
    keys = ["issue_day", "measure", "age_months"]
    seen_table = BatchTable(spark, f"{base_dir}/counted_updates", _SEEN_UPDATES_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_updates_df = seen_table.add(
            _deduplicate_updates(batch_df, seen_table.read(before=batch_id)), batch_id
        )
        sums_df = new_updates_df.groupBy(*keys).agg(
            F.count("*").alias("n_updates"),
            F.count_if("is_withdrawn").alias("n_withdrawn"),
            F.count_if("has_no_county").alias("n_no_county"),
        )
        write_table(
            _build_feed_report(
                update_running_totals(sums_df, keys, batch_id, f"{path}_totals")
            ),
            path,
        )

    run_foreach_batch(
        open_source_stream(spark, data_dir, "climate_updates", options),
        write_batch,
        path,
        options,
        seen_table,
    )
    return read_table(spark, path, _REPORT_SCHEMA)
