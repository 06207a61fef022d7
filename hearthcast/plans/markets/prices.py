"""Home-price trends by region, metropolitan area and state."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthcast.functions.keys import state_code
from hearthcast.functions.months import month_end
from hearthcast.operators.hazards import get_latest_county_attributes
from hearthcast.operators.peers import join_peer_totals
from hearthcast.operators.prices import (
    select_county_series,
    explode_non_null_changes,
    build_region_series,
)
from hearthcast.sources.catalog import load_sources, read_source
from hearthcast.sources.schemas import TARGET

NATION_CODE = 0


def state_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound population-weighted monthly price changes into state and national price indices.

    Returns one row per area and month. The index has a base of 100 before the area's first month.
    Counties without a positive population are excluded.
    """
    sources = load_sources(spark, data_dir, ["risk_counties", "home_values"])
    weights = get_latest_county_attributes(
        sources["risk_counties"], "population"
    ).filter("population > 0")
    weighted = select_county_series(build_region_series(sources["home_values"])).join(
        weights, "fips"
    )
    area_changes = (
        explode_non_null_changes(weighted, "fips", "population")
        .withColumn("state", state_code(F.col("fips")))
        .groupingSets(
            [["state", "year", "month"], ["year", "month"]], "state", "year", "month"
        )
        .agg(
            F.count("*").alias("n_counties"),
            F.sum("population").alias("population"),
            (F.sum(F.col(TARGET) * F.col("population")) / F.sum("population")).alias(
                TARGET
            ),
        )
    )
    cumulative_window = Window.partitionBy("state").orderBy("year", "month")
    return area_changes.select(
        F.when(F.isnull("state"), "nation").otherwise("state").alias("level"),
        F.coalesce("state", F.lit(NATION_CODE)).alias("state_code"),
        *area_changes.drop("state").columns,
        (100 * F.product(1 + F.col(TARGET) / 100).over(cumulative_window)).alias(
            "price_index"
        ),
    )


def metro_relative_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's monthly price change with its metro area's leave-one-out mean.

    Regions in a metro area share a market, so a persistent ``mean_excess`` suggests a local factor
    such as a hazard. Subtracting each region from its metro totals avoids a pairwise self-join.
    """
    metro_values = read_source(spark, data_dir, "home_values").filter(
        "metro IS NOT NULL"
    )
    series = build_region_series(metro_values, "metro")
    id_cols = ["regionid", "fips", "metro"]
    return (
        join_peer_totals(series, series, "metro", *id_cols)
        .filter("peers.n > 1")
        .withColumn("peer_change", F.expr(f"(peers.total - {TARGET}) / (peers.n - 1)"))
        .groupBy(*id_cols)
        .agg(
            F.count("*").cast("int").alias("n_months"),
            F.avg(TARGET).alias("mean_change"),
            F.avg("peer_change").alias("mean_peer_change"),
            F.avg(F.col(TARGET) - F.col("peer_change")).alias("mean_excess"),
        )
    )


def _max_drawdown(points: Column) -> Column:
    """Return a struct with the maximum drawdown, in percent, and the first month it is reached."""

    def update_state(acc: Column, point: Column) -> Column:
        peak = F.greatest(acc["peak"], point["value"])
        drawdown = (peak - point["value"]) / peak * 100
        trough_month = F.when(drawdown > acc["fall"], point["month"]).otherwise(
            acc["month"]
        )
        return make_state(peak, F.greatest(drawdown, acc["fall"]), trough_month)

    def make_state(peak: Column, drawdown: Column, trough_month: Column) -> Column:
        return F.struct(
            peak.alias("peak"), drawdown.alias("fall"), trough_month.alias("month")
        )

    return F.aggregate(
        points,
        make_state(F.lit(0.0), F.lit(0.0), F.lit(None).cast("int")),
        update_state,
    )


def price_growth_and_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's compound annual growth rate and maximum drawdown.

    Only positive values are used. Each row holds a region's full series, so no shuffle is needed.
    """
    points = F.expr("""filter(
               transform(monthly_values, (value, i) -> struct(value, first_month + i AS month)),
               point -> point.value > 0 AND NOT isnan(point.value))""")
    regions = (
        build_region_series(read_source(spark, data_dir, "home_values"))
        .select("regionid", "fips", F.explode(F.array(points)).alias("points"))
        .filter("size(points) >= 2")
        .withColumn("worst", _max_drawdown(F.col("points")))
    )
    first = F.element_at("points", 1)
    last = F.element_at("points", -1)
    yearly_factor = F.pow(
        last["value"] / first["value"], 12 / (last["month"] - first["month"])
    )
    return regions.select(
        "regionid",
        "fips",
        F.size("points").alias("n_values"),
        month_end(first["month"]).alias("first_month"),
        month_end(last["month"]).alias("last_month"),
        (100 * (yearly_factor - 1)).alias("annual_growth_pct"),
        F.col("worst.fall").alias("max_drawdown_pct"),
        month_end(F.col("worst.month")).alias("trough_month"),
    )
