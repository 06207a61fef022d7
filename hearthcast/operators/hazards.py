"""County features from the wide hazard table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.numbers import nan_to_null, truncated_sum
from hearthcast.operators.relational import get_latest_rows
from hearthcast.sources.schemas import EVENT_COLUMNS


def get_latest_county_attributes(
    risk_counties: DataFrame, *attributes: Column | str, newest: Column | str = "oid_"
) -> DataFrame:
    """Return the attributes of the latest row for each ``fips``, plus ``n_source_rows``.

    Attributes are projected before deduplication to avoid shuffling the full wide table.
    """
    projected_df = risk_counties.filter("stcofips IS NOT NULL").select(
        F.col("stcofips").alias("fips"), F.struct(newest).alias("_age"), *attributes
    )
    return get_latest_rows(
        projected_df, ["fips"], ["_age"], F.count("*").alias("n_source_rows")
    ).drop("_age")


def build_hazard_features(
    risk_counties: DataFrame, newest: Column | str = "oid_"
) -> DataFrame:
    """Return each county's event total, drought severity and flood risk score, as published."""
    return get_latest_county_attributes(
        risk_counties,
        truncated_sum(EVENT_COLUMNS).alias("total_events"),
        nan_to_null("drgt_afreq").alias("drought_severity"),
        nan_to_null("rfld_risks").alias("flood_risk_score"),
        newest=newest,
    )
