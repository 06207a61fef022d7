"""Historical climate and hazard statistics by county."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthcast.functions.keys import COUNTY_YEAR
from hearthcast.functions.numbers import has_value
from hearthcast.operators.climate import monthly_measure, fit_warming_trends
from hearthcast.operators.hazards import get_latest_county_attributes
from hearthcast.operators.monthly import month_ordered_window
from hearthcast.plans.inputs import load_county_histories
from hearthcast.sources.catalog import load_sources
from hearthcast.sources.schemas import EVENT_COLUMNS, HAZARD_CODES, MEASURES, TARGET

# Baseline period (inclusive) for monthly temperature normals.
NORMAL_YEARS = (1991, 2020)


def county_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate climate measures and compounded home-price growth by county and year.

    Duplicate readings for a month are averaged first. ``price_growth_pct`` is null unless all
    twelve months have a price change.
    """
    growth = 100 * (F.product(1 + F.col(TARGET) / 100) - 1)
    return (
        load_county_histories(spark, data_dir, MEASURES)
        .groupBy(*COUNTY_YEAR)
        .agg(
            F.count("*").cast("int").alias("n_months"),
            F.avg("avg_temp_f").alias("mean_temp_f"),
            F.max("max_temp_f").alias("highest_temp_f"),
            F.min("min_temp_f").alias("lowest_temp_f"),
            F.sum("precip_inches").alias("precip_inches"),
            F.count(TARGET).cast("int").alias("price_months"),
            F.when(F.count(TARGET) == 12, growth).alias("price_growth_pct"),
        )
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county-month's temperature anomaly and its trailing 12-month mean.

    The normal is the county's 1991-2020 mean for that calendar month, so anomalies control for
    location and seasonality. The trailing window spans calendar months, not rows.
    """
    county_months = monthly_measure(
        load_sources(spark, data_dir, ["avg_temperature"]), "avg_temp_f"
    )
    baseline_temp = F.when(F.col("year").between(*NORMAL_YEARS), F.col("temp_f"))
    trailing_window = month_ordered_window("fips").rangeBetween(-11, 0)
    return (
        county_months.withColumnRenamed("avg_temp_f", "temp_f")
        .withColumn(
            "normal_f", F.avg(baseline_temp).over(Window.partitionBy("fips", "month"))
        )
        .withColumn("anomaly_f", F.col("temp_f") - F.col("normal_f"))
        .withColumns(
            {
                "trailing_anomaly_f": F.avg("anomaly_f").over(trailing_window),
                "trailing_months": F.count("anomaly_f")
                .over(trailing_window)
                .cast("int"),
            }
        )
    )


def county_warming_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's warming trend in degrees per decade.

    The trend is the least-squares slope of annual mean temperature. Only complete years are used,
    since a missing winter would look like warming, and a county needs at least two of them.
    """
    return fit_warming_trends(load_sources(spark, data_dir, ["avg_temperature"]))


def hazard_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual event rate per county and hazard, and rank hazards within each county.

    The period of record varies by hazard, so raw counts are not comparable. Rate and rank are null
    when the period of record is unknown.
    """
    sources = load_sources(spark, data_dir, ["risk_counties", "hazard_info"])
    prefixes = [code.upper() for code in HAZARD_CODES]
    events = (
        get_latest_county_attributes(sources["risk_counties"], *EVENT_COLUMNS)
        .select("fips", *EVENT_COLUMNS)
        .toDF("fips", *prefixes)
        .unpivot("fips", prefixes, "prefix", "events")
        .filter(has_value("events"))
    )
    # Small enough to broadcast: at most one row for each of the 18 hazards.
    hazards = F.broadcast(sources["hazard_info"].filter(F.col("prefix").isin(prefixes)))
    rate = F.when(F.col("totalyears") > 0, F.col("events") / F.col("totalyears"))
    rank = F.rank().over(
        Window.partitionBy("fips").orderBy(F.desc_nulls_last("events_per_year"))
    )
    return (
        events.join(hazards, "prefix", "left")
        .select("fips", "prefix", "hazard", "events", rate.alias("events_per_year"))
        .withColumn("rate_rank", F.when(F.isnotnull("events_per_year"), rank))
    )
