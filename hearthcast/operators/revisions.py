"""Applies update feeds with late-arriving, duplicate and out-of-order records.

A revisable column ``x`` has a matching ``x_version``: the issue time and id of the update that
set it, or null for an original value. The highest version always takes precedence, so merges are
idempotent and order-independent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.keys import COUNTY_MONTH
from hearthcast.functions.months import (
    month_index,
    month_index_from_date,
    year_and_month,
)
from hearthcast.functions.numbers import nan_to_null, percent_change
from hearthcast.operators.prices import join_series, value_at
from hearthcast.sources.schemas import MEASURES

REGION_MONTH = ["regionid", "year", "month"]
PRICE_INPUTS = ["home_value", "previous_value"]
VERSION_TYPE = "struct<issued_at: timestamp, update_id: bigint>"


def version_of(column: str) -> str:
    return f"{column}_version"


def is_revised(column: str) -> Column:
    return F.isnotnull(version_of(column))


def revisable_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{c} double, {version_of(c)} {VERSION_TYPE}" for c in columns)


def with_null_versions(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add null version columns to mark ``columns`` as never revised."""
    return rows.withColumns(
        {version_of(c): F.lit(None).cast(VERSION_TYPE) for c in columns}
    )


def _rejection_reason() -> Column:
    is_known_measure = F.col("measure").isin(MEASURES)
    return F.when(F.isnull("fips"), "no_county").when(
        ~is_known_measure, "unknown_measure"
    )


def get_valid_climate_updates(updates: DataFrame) -> DataFrame:
    valid_updates = updates.filter(
        F.isnotnull("fips") & F.col("measure").isin(MEASURES)
    )
    return valid_updates.withColumn("reading", nan_to_null("reading"))


def get_rejected_climate_updates(updates: DataFrame) -> DataFrame:
    """Return the invalid updates with their rejection ``reason``."""
    return updates.withColumn("reason", _rejection_reason()).filter(
        "reason IS NOT NULL"
    )


def _flatten_versioned_structs(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Flatten ``(version, value)`` structs into separate value and version columns."""
    return rows.selectExpr(
        *keys,
        *(f"{column}.value AS {column}" for column in columns),
        *(f"{column}.version AS {version_of(column)}" for column in columns),
    )


def _get_latest_by_column(
    updates: DataFrame,
    keys: Sequence[str],
    value_col: str,
    conditions: dict[str, Column],
) -> DataFrame:
    """Return one row per key with the latest value and version of each column.

    ``conditions`` maps each column to the condition under which an update applies to it.
    """
    version = F.struct("issued_at", "update_id").alias("version")
    update = F.struct(version, nan_to_null(value_col).alias("value"))
    latest = updates.groupBy(*keys).agg(
        *(
            F.max(F.when(cond, update)).alias(column)
            for column, cond in conditions.items()
        )
    )
    return _flatten_versioned_structs(latest, keys, list(conditions))


def newest_versions(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate to one row per key, keeping the latest version of each revisable column."""
    agg_exprs = (
        f"max(struct({version_of(c)} AS version, {c} AS value)) AS {c}" for c in columns
    )
    return _flatten_versioned_structs(
        rows.groupBy(*keys).agg(*map(F.expr, agg_exprs)), keys, columns
    )


def get_latest_climate(updates: DataFrame) -> DataFrame:
    """Return one row per updated county-month, with each measure's latest reading and version."""
    conditions = {measure: F.col("measure") == measure for measure in MEASURES}
    return _get_latest_by_column(
        get_valid_climate_updates(updates), COUNTY_MONTH, "reading", conditions
    )


def get_latest_home_values(updates: DataFrame) -> DataFrame:
    """Return one row per updated region-month, with its latest ``home_value`` and version."""
    monthly_updates = updates.withColumns(
        {"year": F.year("month_end"), "month": F.month("month_end")}
    )
    return _get_latest_by_column(
        monthly_updates, REGION_MONTH, "home_value", {"home_value": F.lit(True)}
    )


def get_restated_price_inputs(updates: DataFrame, series: DataFrame) -> DataFrame:
    """Return both inputs of each price change the updates affect, with the region's ``fips``.

    An update sets the ``home_value`` of its own month and the ``previous_value`` of the next. An
    input without an update falls back to the region's series.
    """
    exploded = updates.withColumn("ahead", F.expr("explode(array(0, 1))")).select(
        "*", *year_and_month(month_index_from_date("month_end") + F.col("ahead"))
    )
    conditions = {
        column: F.col("ahead") == offset for offset, column in enumerate(PRICE_INPUTS)
    }
    latest = _get_latest_by_column(exploded, REGION_MONTH, "home_value", conditions)
    input_exprs = {
        column: F.when(is_revised(column), F.col(column)).otherwise(
            value_at(month_index() - lag)
        )
        for lag, column in enumerate(PRICE_INPUTS)
    }
    restated = join_series(latest, series, "regionid").withColumns(input_exprs)
    return restated.select(*latest.columns, "fips")


def with_price_change(inputs: DataFrame) -> DataFrame:
    return inputs.withColumn("price_change", percent_change(*map(F.col, PRICE_INPUTS)))


def upsert(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Insert new keys, and update each column of an existing key if the incoming version is newer.

    Both sides must be unique on ``keys``. Other stored columns are kept, and null in inserted rows.
    """
    revisable_cols = [*columns, *map(version_of, columns)]
    joined = stored.withColumn("_known", F.lit(True)).join(
        changes.select(*keys, F.struct(*revisable_cols).alias("_change")),
        list(keys),
        "full",
    )
    merge_exprs = {}
    for column in columns:
        old_version = F.col(version_of(column))
        new_version = F.col("_change")[version_of(column)]
        should_apply = (
            F.isnull("_known")
            | (new_version > old_version)
            | (old_version.isNull() & new_version.isNotNull())
        )
        for name in (column, version_of(column)):
            merge_exprs[name] = F.when(should_apply, F.col("_change")[name]).otherwise(
                F.col(name)
            )
    return joined.withColumns(merge_exprs).select(*stored.columns)
