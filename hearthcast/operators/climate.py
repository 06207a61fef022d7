"""County-month climate aggregates, warming trends and seasonal climate profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.keys import COUNTY_MONTH, COUNTY_YEAR
from hearthcast.functions.months import MONTHS_OF_YEAR
from hearthcast.functions.numbers import has_value
from hearthcast.functions.statistics import center_and_scale
from hearthcast.operators.monthly import (
    aggregate_county_months,
    pack_months,
    unpack_months,
    with_previous_month,
)
from hearthcast.operators.relational import union_all
from hearthcast.sources.catalog import Sources
from hearthcast.sources.schemas import MEASURES, SOURCE_BY_MEASURE
from hearthcast.sources.tables import materialize

PROFILE_SOURCES = ["avg_temperature", "precipitation"]

# Aggregate function used to deduplicate each measure's readings within a county-month.
_DEDUP_AGGREGATES = {
    "avg_temp_f": "avg",
    "max_temp_f": "max",
    "min_temp_f": "min",
    "precip_inches": "max",
}


def filter_valid_readings(df: DataFrame, measure: str) -> DataFrame:
    """Keep rows that have both a county FIPS code and a value for ``measure``."""
    return df.filter(F.isnotnull("fips") & has_value(measure))


def packed_measure(sources: Sources, measure: str) -> DataFrame:
    """Return a measure's readings packed into one row per county and year."""
    return pack_months(
        sources[SOURCE_BY_MEASURE[measure]], measure, _DEDUP_AGGREGATES[measure]
    )


def monthly_measure(sources: Sources, measure: str) -> DataFrame:
    """Return one row per county-month with a reading for ``measure``, partitioned by county."""
    return aggregate_county_months(
        sources[SOURCE_BY_MEASURE[measure]], measure, _DEDUP_AGGREGATES[measure]
    )


def merge_climate_sources(sources: Sources) -> DataFrame:
    """Merge the four climate sources into one row per county-month present in any of them."""
    packed_df = union_all(packed_measure(sources, measure) for measure in MEASURES)
    merged_df = packed_df.groupBy(*COUNTY_YEAR).agg(
        F.bit_or("months_seen").alias("months_seen"),
        *(
            F.any_value(measure, ignoreNulls=True).alias(measure)
            for measure in MEASURES
        ),
    )
    return unpack_months(merged_df, MEASURES)


def compute_sea_level_changes(gauges: DataFrame) -> DataFrame:
    """Compute the month-over-month change in each county's mean sea level, in millimetres."""
    levels = aggregate_county_months(gauges, "sea_level_mm", "avg")
    return with_previous_month(levels, "fips", "sea_level_mm").selectExpr(
        *COUNTY_MONTH, "sea_level_mm - previous_value AS sea_level_change"
    )


def yearly_mean(packed_column: str) -> Column:
    """Return the mean of a packed column, or null if any of the twelve months is missing."""
    return (
        F.expr(" + ".join(f"{packed_column}[{month - 1}]" for month in MONTHS_OF_YEAR))
        / 12
    )


def fit_warming_trends(sources: Sources) -> DataFrame:
    """Fit each county's least-squares temperature trend on complete years (minimum of two)."""
    return (
        packed_measure(sources, "avg_temp_f")
        .withColumn("annual_f", yearly_mean("avg_temp_f"))
        .filter("annual_f IS NOT NULL")
        .groupBy("fips")
        .agg(
            F.count("*").cast("int").alias("n_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.avg("annual_f").alias("mean_temp_f"),
            (10 * F.regr_slope("annual_f", "year")).alias("trend_f_per_decade"),
        )
        .filter("n_years >= 2")
    )


def _seasonal_means(readings: DataFrame, measure: str) -> DataFrame:
    """Return each county's twelve monthly means as ``measure``, dropping incomplete counties."""
    means = ", ".join(
        f"avg({measure}) FILTER (WHERE month = {m})" for m in MONTHS_OF_YEAR
    )
    counties = (
        filter_valid_readings(readings, measure)
        .groupBy("fips")
        .agg(F.expr(f"array({means})"))
    )
    return counties.toDF("fips", measure).filter(F.forall(measure, F.isnotnull))


def build_climate_profiles(sources: Sources) -> DataFrame:
    """Build each county's ``profile`` vector of monthly mean temperature and precipitation.

    Counties missing any of the 24 values are dropped. Each dimension is standardised across the
    remaining counties, so temperature and precipitation contribute equally to distances.
    """
    temperatures = _seasonal_means(sources["avg_temperature"], "avg_temp_f")
    precipitation = _seasonal_means(sources["precipitation"], "precip_inches")
    joined = temperatures.join(precipitation, "fips")
    raw = materialize(
        joined.select("fips", F.concat("avg_temp_f", "precip_inches").alias("means"))
    )

    stats_df = (
        raw.select(F.posexplode("means")).groupBy("pos").agg(center_and_scale("col"))
    )
    scaled = [
        f"(means[{position}] - {center!r}D) / {scale!r}D"
        for position, (center, scale) in sorted(stats_df.collect())
    ]
    return raw.selectExpr(
        "fips", f"CAST(array({', '.join(scaled)}) AS ARRAY<DOUBLE>) AS profile"
    )
