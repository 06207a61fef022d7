"""Data quality audits of the values in the climate sources and the panel."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthcast.functions.keys import COUNTY_MONTH
from hearthcast.functions.months import month_index, month_start
from hearthcast.operators.climate import filter_valid_readings
from hearthcast.operators.panel import build_panel
from hearthcast.operators.profiling import summarize
from hearthcast.operators.relational import repartition_packed_rows, union_all
from hearthcast.plans.inputs import load_panel
from hearthcast.sources.catalog import load_sources
from hearthcast.sources.schemas import CLIMATE_SOURCES, PANEL_FEATURES, TARGET

_CONSISTENCY_CHECKS = {
    "avg_above_max": "avg_temp_f > max_temp_f",
    "avg_below_min": "avg_temp_f < min_temp_f",
    "min_above_max": "min_temp_f > max_temp_f",
    "negative_precip": "precip_inches < 0",
    "date_mismatch": "year(date) <> year OR month(date) <> month",
}

# Number of months per 64-bit bitmask, leaving one padding bit at each end.
_BLOCK_MONTHS = 62

_PERCENTILES = [1, 5, 25, 50, 75, 95, 99]

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4000


def climate_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List county-months whose climate readings are inconsistent with each other or their date.

    The panel keeps implausible readings unchanged, so this report flags them. Returns one row per
    county-month and ``problem``, with the number of affected average-temperature rows.
    """
    readings = build_panel(load_sources(spark, data_dir, CLIMATE_SOURCES), "date")
    failures = F.array(
        *(F.when(F.expr(expr), name) for name, expr in _CONSISTENCY_CHECKS.items())
    )
    return (
        readings.filter(
            f"fips IS NOT NULL AND ({' OR '.join(_CONSISTENCY_CHECKS.values())})"
        )
        .select(*COUNTY_MONTH, F.explode(failures).alias("problem"))
        .filter("problem IS NOT NULL")
        .groupBy(*COUNTY_MONTH, "problem")
        .agg(F.count("*").alias("n_rows"))
    )


def climate_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive missing months in each county's climate series.

    Returns one row per source, county and gap. Months before a county's first reading or after its
    last do not count as gaps.
    """
    sources = load_sources(spark, data_dir, CLIMATE_SOURCES)
    observed = union_all(
        filter_valid_readings(sources[name], measure).select(
            F.lit(name).alias("source_name"), "fips", month_index().alias("at")
        )
        for name, measure in CLIMATE_SOURCES.items()
    )
    bitmasks = (
        observed.withColumn("bit", F.pmod("at", _BLOCK_MONTHS).cast("int") + 1)
        .groupBy("source_name", "fips", F.expr("at - bit").alias("origin"))
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("months_seen"))
    )
    n_readings = union_all(df.select("fips") for df in sources.values()).count()
    # Only the first and last month of a consecutive run can be adjacent to a gap.
    has_prev, has_curr, has_next = (
        F.expr(f"getbit(months_seen, bit + {n}) = 1") for n in (-1, 0, 1)
    )
    boundaries = (
        repartition_packed_rows(bitmasks, "fips", n_readings)
        .withColumn("bit", F.expr(f"explode(sequence(1, {_BLOCK_MONTHS}))"))
        .filter(has_curr & ~(has_prev & has_next))
        .select(
            "source_name",
            "fips",
            F.expr("origin + bit").alias("at"),
            has_next.alias("goes_on"),
        )
    )
    next_month = F.lead("at").over(
        Window.partitionBy("fips", "source_name").orderBy("at")
    )
    return (
        boundaries.withColumn("n_months", (next_month - F.col("at") - 1).cast("int"))
        .filter("n_months > 0 AND NOT goes_on")
        .select(
            "source_name",
            "fips",
            month_start(F.expr("at + 1")).alias("gap_start"),
            month_start(F.expr("at + n_months")).alias("gap_end"),
            "n_months",
        )
    )


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly null counts and summary statistics for each panel feature and the target.

    Returns one row per year and column. ``std_value`` is the population standard deviation.
    """
    column_aggs = [
        [
            F.lit(column).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(column)).alias("n_null"),
            F.min(column).cast("double").alias("min_value"),
            F.max(column).cast("double").alias("max_value"),
            F.avg(column).alias("mean_value"),
            F.stddev_pop(column).alias("std_value"),
        ]
        for column in [*PANEL_FEATURES, TARGET]
    ]
    return summarize(load_panel(spark, data_dir), column_aggs, by=["year"])


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each feature and the target in a single pass.

    Use when exact quantiles are too expensive. Only rows with a non-null target are included. Each
    estimate is an observed value with a relative rank error below 0.1%.
    """
    labelled = load_panel(spark, data_dir).filter(F.isnotnull(TARGET))
    fractions = [percent / 100 for percent in _PERCENTILES]
    column_aggs = [
        [
            F.lit(column).alias("column_name"),
            F.count(column).alias("n_values"),
            F.percentile_approx(column, fractions, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        ]
        for column in [*PANEL_FEATURES, TARGET]
    ]
    return (
        summarize(labelled, column_aggs)
        .select("*", F.posexplode(F.lit(_PERCENTILES)).alias("pos", "percent"))
        .selectExpr("column_name", "percent", "n_values", "estimates[pos] AS estimate")
    )
