"""Audits of the source tables' join keys."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.keys import COUNTY_MONTH, COUNTY_YEAR
from hearthcast.functions.months import explode_months, month_index
from hearthcast.operators.climate import filter_valid_readings
from hearthcast.operators.monthly import count_by_month, select_month_values
from hearthcast.operators.prices import (
    compute_county_price_changes,
    parse_month_columns,
    region_fips,
)
from hearthcast.operators.relational import union_all
from hearthcast.sources.catalog import Sources, load_sources
from hearthcast.sources.schemas import CLIMATE_SOURCES
from hearthcast.sources.tables import materialize

ALL_YEARS = -1

_MAX_BIGINT = 2**63 - 1

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8 percent.
_SKETCH_BITS = 14

log = logging.getLogger(__name__)


def _select_source_keys(sources: Sources) -> dict[str, DataFrame]:
    """Select the join key columns of each of the six panel sources."""
    return {
        **{name: sources[name].select(*COUNTY_MONTH) for name in CLIMATE_SOURCES},
        "risk_counties": sources["risk_counties"].select(
            F.col("stcofips").alias("fips")
        ),
        "home_values": sources["home_values"].select(region_fips()),
    }


def _count_rows_per_key(sources: Sources) -> dict[str, DataFrame]:
    """Count rows per key in a column named after each source. Monthly counts are packed by year."""

    def count_rows(name: str, keys: DataFrame) -> DataFrame:
        if name in CLIMATE_SOURCES:
            return count_by_month(keys, name)
        return keys.groupBy("fips").agg(F.count("*").alias(name))

    return {
        name: count_rows(name, keys)
        for name, keys in _select_source_keys(sources).items()
    }


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the join keys of the six panel sources are non-null and unique.

    Returns one row per source. A failed check is reported in ``passed`` and does not stop the job.
    """

    def audit_source(name: str, counts: DataFrame) -> DataFrame:
        n_rows = F.explode(name) if name in CLIMATE_SOURCES else F.col(name)
        key_counts = counts.withColumn("n_all", n_rows)
        return key_counts.withColumn(
            "n", F.expr("IF(fips IS NULL, 0, n_all)")
        ).selectExpr(
            f"'{name}' AS source_name",
            "sum(n_all) AS n_rows",
            "sum(n_all - n) AS n_null_key",
            "count_if(n > 0) AS n_keys",
            "count_if(n > 1) AS n_repeated_keys",
            "sum(greatest(n - 1, 0)) AS n_surplus_rows",
            "max(n) AS max_rows_per_key",
        )

    counts = _count_rows_per_key(load_sources(spark, data_dir))
    report = union_all(audit_source(name, df) for name, df in counts.items()).fillna(0)
    return report.withColumn("passed", F.expr("n_null_key = 0 AND n_repeated_keys = 0"))


def _left_join_row_count(n_rows: Column, n_matches: Column | str) -> Column:
    """Return the row count of a left join with ``n_matches`` per row, capped at max bigint."""
    product = F.try_multiply(n_rows, F.greatest(n_matches, F.lit(1)))
    return F.coalesce(product, F.lit(_MAX_BIGINT))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the counties whose rows would fan out if the sources were joined without deduplication.

    Fan-out is computed from key counts, without producing the joined rows. Counts are capped at
    the maximum bigint, and a warning logs how many counties reached the cap.
    """
    sources = load_sources(spark, data_dir)
    counts = {
        name: df.filter("fips IS NOT NULL")
        for name, df in _count_rows_per_key(sources).items()
    }
    spine_source, *lookup_sources = CLIMATE_SOURCES
    county_years = counts[spine_source]
    for source in lookup_sources:
        county_years = county_years.join(
            counts[source].hint("merge"), COUNTY_YEAR, "left"
        )
    county_months = select_month_values(
        county_years.withColumn("month", explode_months()), CLIMATE_SOURCES
    )
    n_climate_rows = reduce(_left_join_row_count, lookup_sources, F.col(spine_source))

    month_cols = parse_month_columns(sources["home_values"].columns)
    in_price_period = month_index().between(min(month_cols) + 1, max(month_cols))
    counties = (
        county_months.groupBy("fips")
        .agg(
            F.sum(spine_source).alias("spine_rows"),
            F.try_sum(F.when(in_price_period, n_climate_rows).otherwise(0)).alias(
                "priced"
            ),
            F.try_sum(F.when(in_price_period, 0).otherwise(n_climate_rows)).alias(
                "unpriced"
            ),
        )
        .join(counts["risk_counties"].toDF("fips", "risk_rows"), "fips", "left")
        .join(counts["home_values"].toDF("fips", "home_rows"), "fips", "left")
        .fillna(0, ["risk_rows", "home_rows"])
    )
    n_after_price_join = F.try_add(
        _left_join_row_count(F.col("priced"), "home_rows"), "unpriced"
    )
    n_joined_rows = _left_join_row_count(n_after_price_join, "risk_rows").alias(
        "joined_rows"
    )
    report = counties.select(
        "fips", "spine_rows", n_joined_rows, "risk_rows", "home_rows"
    )
    fanout_counties = materialize(report.filter("joined_rows > spine_rows"))
    if n_capped := fanout_counties.filter(F.col("joined_rows") == _MAX_BIGINT).count():
        log.warning("joined_rows is only a lower bound for %d counties", n_capped)
    return fanout_counties


def county_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source coverage per county, and count price changes that lack a temperature row.

    Months are encoded as a bitmask, so only one small row per county-year is shuffled.
    """
    sources = load_sources(spark, data_dir)
    keys = _select_source_keys(sources)
    climate_cols = ["avg_months", "max_months", "min_months", "precip_months"]
    monthly_keys = dict(zip(climate_cols, map(keys.get, CLIMATE_SOURCES), strict=True))
    monthly_keys["price_months"] = compute_county_price_changes(sources["home_values"])
    county_keys = {
        "has_risk": keys["risk_counties"],
        "has_home_values": keys["home_values"],
    }

    bitmasks = [
        df.selectExpr(*COUNTY_YEAR, f"shiftleft(1, month) AS {name}")
        for name, df in monthly_keys.items()
    ]
    bitmasks += [
        df.selectExpr("fips", f"1 AS {name}") for name, df in county_keys.items()
    ]
    county_years = (
        union_all(bitmasks)
        .filter("fips IS NOT NULL")
        .groupBy(*COUNTY_YEAR)
        .agg(
            *(
                F.coalesce(F.bit_or(name), F.lit(0)).alias(name)
                for name in [*monthly_keys, *county_keys]
            )
        )
    )
    return county_years.groupBy("fips").agg(
        *(F.sum(F.bit_count(name)).alias(name) for name in climate_cols),
        *((F.max(name) > 0).alias(name) for name in county_keys),
        F.sum(F.bit_count("price_months")).alias("price_months"),
        F.sum(F.bit_count(F.expr("price_months & ~avg_months"))).alias(
            "lost_price_months"
        ),
    )


def approx_reporting_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct county and county-month counts per climate source and year.

    Year -1 is the rollup of all years. It merges the yearly HyperLogLog sketches to avoid a second
    scan.
    """
    sources = load_sources(spark, data_dir, CLIMATE_SOURCES)
    yearly_sketches = union_all(
        filter_valid_readings(sources[name], measure)
        .groupBy(F.lit(name).alias("source_name"), "year")
        .agg(
            F.count("*").alias("n_readings"),
            F.hll_sketch_agg("fips", _SKETCH_BITS).alias("counties"),
            F.hll_sketch_agg(F.xxhash64(*COUNTY_MONTH), _SKETCH_BITS).alias(
                "county_months"
            ),
        )
        for name, measure in CLIMATE_SOURCES.items()
    )

    def estimate_distinct(sketch_col: str) -> Column:
        # Union the sketch with itself to make the estimate independent of insertion order.
        merged = F.hll_union_agg(sketch_col)
        return F.hll_sketch_estimate(F.hll_union(merged, merged)).alias(
            f"approx_{sketch_col}"
        )

    return (
        yearly_sketches.withColumn("year", F.explode(F.array("year", F.lit(ALL_YEARS))))
        .groupBy("source_name", "year")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            *map(estimate_distinct, ["counties", "county_months"]),
        )
    )
