"""Analysis of coastal home prices in relation to observed sea-level rise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.keys import state_code
from hearthcast.operators.climate import filter_valid_readings, yearly_mean
from hearthcast.operators.monthly import pack_months
from hearthcast.operators.peers import join_peer_totals
from hearthcast.operators.prices import select_county_series, build_region_series
from hearthcast.sources.catalog import load_sources
from hearthcast.sources.schemas import TARGET
from hearthcast.sources.tables import materialize


def coastal_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coastal county's sea-level rise and price growth relative to inland counties.

    A county is coastal if it has a gauge reading. Sea-level rise is the regression slope over
    complete years. Each monthly price change is compared with that month's mean for inland counties
    in the same state; ``price_gap`` is the mean difference, in percentage points per month.
    """
    sources = load_sources(spark, data_dir, ["sea_level", "home_values"])
    readings = filter_valid_readings(sources["sea_level"], "sea_level_mm")
    county_years = pack_months(readings, "sea_level_mm", "avg")
    mean_level = yearly_mean("sea_level_mm")
    sea_level_trends = materialize(
        county_years.groupBy("fips").agg(
            F.count(mean_level).cast("int").alias("n_years"),
            F.when(F.count(mean_level) > 1, F.regr_slope(mean_level, "year")).alias(
                "rise_mm_per_year"
            ),
        )
    )

    counties = select_county_series(build_region_series(sources["home_values"]))
    series = materialize(
        counties.join(sea_level_trends, "fips", "left").withColumn(
            "state", state_code(F.col("fips"))
        )
    )
    is_coastal = F.isnotnull("n_years")
    price_gaps = (
        join_peer_totals(
            series.filter(is_coastal), series.filter(~is_coastal), "state", "fips"
        )
        .filter("peers.n > 0")
        .groupBy("fips")
        .agg(
            F.count("*").cast("int").alias("n_months"),
            F.avg(TARGET).alias("coastal_change"),
            F.avg(F.expr("peers.total / peers.n")).alias("inland_change"),
        )
        .withColumn("price_gap", F.expr("coastal_change - inland_change"))
    )
    return sea_level_trends.join(price_gaps, "fips", "left").fillna({"n_months": 0})
