"""Jobs that upsert the update feeds into the stored climate and home value tables.

The initial load is skipped if the table is already fully written, so a job can be rerun after an
interruption or when its feed has new records.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.keys import COUNTY_MONTH
from hearthcast.functions.months import month_end, month_index
from hearthcast.operators import revisions
from hearthcast.operators.climate import merge_climate_sources
from hearthcast.operators.prices import explode_monthly_values, build_region_series
from hearthcast.operators.revisions import REGION_MONTH, is_revised, revisable_schema
from hearthcast.sources import files
from hearthcast.sources.catalog import load_sources
from hearthcast.sources.schemas import CLIMATE_SOURCES, MEASURES
from hearthcast.sources.tables import YearPartitionedTable, write_table

_CLIMATE_SCHEMA = f"fips bigint, year int, month int, {revisable_schema(MEASURES)}, in_sources boolean"
_HOME_VALUE_SCHEMA = f"regionid bigint, year int, month int, {revisable_schema(['home_value'])}, in_sources boolean"


def _build_initial_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    return revisions.with_null_versions(df, columns).withColumn(
        "in_sources", F.lit(True)
    )


def _with_status(merged_df: DataFrame, columns: list[str]) -> DataFrame:
    revised = F.array_contains(F.array(*map(is_revised, columns)), True)
    status = (
        F.when(~revised, "kept")
        .when(F.col("in_sources"), "updated")
        .otherwise("inserted")
    )
    return merged_df.withColumn("status", status)


def climate_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert revised readings into a climate table with one row per county-month.

    Writes the table to ``county_climate`` and rejected updates to ``quarantine``.
    """
    folder = files.resolve_output_folder(spark, out_dir)
    sources = load_sources(spark, data_dir, [*CLIMATE_SOURCES, "climate_updates"])
    table = YearPartitionedTable(spark, f"{folder}/county_climate", _CLIMATE_SCHEMA)
    if not table.is_written():
        table.write(_build_initial_rows(merge_climate_sources(sources), MEASURES))

    updates = sources["climate_updates"]
    write_table(
        revisions.get_rejected_climate_updates(updates),
        f"{folder}/quarantine/climate_updates",
    )
    upsert = partial(revisions.upsert, keys=COUNTY_MONTH, columns=MEASURES)
    table.merge(revisions.get_latest_climate(updates), upsert)
    return _with_status(table.read(), MEASURES).select(
        *COUNTY_MONTH, *MEASURES, "status"
    )


def home_values_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert restated monthly home values into the long-format table ``region_values``.

    The latest update for each region-month is applied, even if it retracts the value. ``status``
    indicates whether a row was kept, updated or inserted.
    """
    folder = files.resolve_output_folder(spark, out_dir)
    sources = load_sources(spark, data_dir, ["home_values", "home_value_updates"])
    table = YearPartitionedTable(spark, f"{folder}/region_values", _HOME_VALUE_SCHEMA)
    if not table.is_written():
        values = explode_monthly_values(
            build_region_series(sources["home_values"]), "regionid"
        )
        table.write(_build_initial_rows(values, ["home_value"]))

    upsert = partial(revisions.upsert, keys=REGION_MONTH, columns=["home_value"])
    table.merge(revisions.get_latest_home_values(sources["home_value_updates"]), upsert)
    return _with_status(table.read(), ["home_value"]).select(
        "regionid",
        month_end(month_index()).alias("month_end"),
        "home_value",
        "home_value_version.update_id",
        "status",
    )
