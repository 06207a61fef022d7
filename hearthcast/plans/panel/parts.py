"""Jobs that each build one intermediate dataset of the panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.keys import format_fips
from hearthcast.functions.numbers import percent_change
from hearthcast.operators import prices
from hearthcast.operators.hazards import build_hazard_features
from hearthcast.operators.monthly import fill_month_gaps, with_previous_month
from hearthcast.operators.panel import build_panel
from hearthcast.operators.relational import lookup_join
from hearthcast.operators.revisions import get_latest_home_values
from hearthcast.sources.catalog import load_sources, read_source
from hearthcast.sources.schemas import CLIMATE_SOURCES, HAZARD_FEATURES


def climate_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the four climate measures, keeping every average-temperature row.

    The other sources are deduplicated per county-month by taking the lowest minimum temperature and
    the highest maximum temperature and precipitation. Rows with a null county key stay unmatched.
    """
    return build_panel(load_sources(spark, data_dir, CLIMATE_SOURCES))


def county_fips_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each market region's FIPS join key, and flag each county's representative region.

    The key is the state code times 1000 plus the county code. If several regions share a key, the
    one with the highest id is chosen, so that the price join never fans out.
    """
    regions = read_source(spark, data_dir, "home_values").select(
        "regionid", prices.region_fips()
    )
    counties = regions.groupBy("fips").agg(
        F.count("*").alias("n_regions"), F.max("regionid").alias("chosen")
    )
    return lookup_join(regions, counties, ["fips"]).select(
        "regionid",
        "fips",
        format_fips(F.col("fips")).alias("fips_text"),
        F.coalesce("n_regions", F.lit(0)).alias("n_regions"),
        F.col("regionid").eqNullSafe(F.col("chosen")).alias("is_chosen"),
    )


def county_hazard_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's event total, drought severity and flood score from the hazard table.

    Uses the latest row per county. Its 18 event counts are summed, treating nulls as 0, and the sum
    is then truncated to an integer. The two scores are passed through unchanged.
    """
    features = build_hazard_features(read_source(spark, data_dir, "risk_counties"))
    return features.select("fips", *HAZARD_FEATURES, "n_source_rows")


def home_values_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the monthly home-value columns into one row per region and month.

    Rows with null values are kept, so every region has every month.
    """
    series = prices.build_region_series(read_source(spark, data_dir, "home_values"))
    return prices.explode_monthly_values(series, "regionid", "fips")


def price_change_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's month-over-month percent change from the wide home-value table.

    This is the model's target. A change is null if either value is missing or the earlier one is 0;
    it is never computed across a gap. Fails unless the month columns are consecutive.
    """
    series = prices.build_region_series(read_source(spark, data_dir, "home_values"))
    return prices.explode_monthly_changes(series, "regionid", "fips")


def price_change_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month change from the home-value feed, handling gaps and restatements.

    Uses the latest update per region and month. Missing months are filled with null-valued rows,
    so that a change is never computed across a gap.
    """
    latest_df = get_latest_home_values(
        read_source(spark, data_dir, "home_value_updates")
    )
    monthly_df = fill_month_gaps(latest_df, "regionid", "home_value")
    change = percent_change(F.col("home_value"), F.col("previous_value"))
    return with_previous_month(monthly_df, "regionid", "home_value").select(
        *monthly_df.columns, change.alias("price_change")
    )
