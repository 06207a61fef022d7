"""Analyses of home prices in relation to warming, flood risk and weather anomalies."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthcast.functions.months import month_index
from hearthcast.functions.numbers import nan_to_null
from hearthcast.functions.statistics import correlation
from hearthcast.operators import prices
from hearthcast.operators.climate import monthly_measure, fit_warming_trends
from hearthcast.operators.hazards import get_latest_county_attributes
from hearthcast.operators.ordering import with_row_numbers
from hearthcast.operators.percentiles import exact_percentiles
from hearthcast.operators.profiling import summarize
from hearthcast.plans.inputs import load_county_histories
from hearthcast.sources.catalog import load_sources
from hearthcast.sources.schemas import MEASURES, TARGET
from hearthcast.sources.tables import materialize, create_small_dataframe

N_QUINTILES = 5
MAX_LAG_MONTHS = 12

# Inclusive lower bounds of flood score bands 2 to 5. Band 0 holds counties without a score.
FLOOD_BAND_STARTS = [20, 40, 60, 80]

# A month is an event if it is wetter than this percentage of its county's months.
WET_PERCENTILE = 99
EVENT_OFFSETS = range(-6, 13)


def _compute_group_percentiles(
    df: DataFrame, group_col: str, value_col: str, **fractions: float
) -> DataFrame:
    """Return one row per group and a column per named exact percentile. Assumes few groups."""
    by_group = exact_percentiles(df, group_col, value_col, list(fractions.values()))
    schema = f"{group_col} int, " + ", ".join(f"{name} double" for name in fractions)
    return create_small_dataframe(
        df.sparkSession, [(key, *by_group[key]) for key in by_group], schema
    )


def warming_vs_appreciation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean monthly price growth across quintiles of county warming trend.

    Returns one row per ``quintile``, where 1 has the lowest trend. Counties are weighted equally.
    """
    sources = load_sources(spark, data_dir, ["avg_temperature", "home_values"])
    changes = prices.compute_county_price_changes(sources["home_values"])
    counties = materialize(
        fit_warming_trends(sources)
        .selectExpr("fips", "trend_f_per_decade AS trend")
        .join(changes.groupBy("fips").agg(F.avg(TARGET).alias("appreciation")), "fips")
    )
    # Round so that floating-point noise does not affect the order of tied trends.
    ranked = with_row_numbers(
        counties.withColumn("level", F.round("trend", 9)), ["level", "fips"]
    )
    quintile_expr = f"int({N_QUINTILES} * (row_no - 1) div group_size + 1) AS quintile"
    quintiles = materialize(ranked.selectExpr(quintile_expr, "trend", "appreciation"))
    summary = quintiles.groupBy("quintile").agg(
        F.count("*").alias("n_counties"),
        F.min("trend").alias("min_trend"),
        F.max("trend").alias("max_trend"),
        F.avg("trend").alias("mean_trend"),
        F.avg("appreciation").alias("mean_appreciation"),
    )
    medians = _compute_group_percentiles(
        quintiles, "quintile", "appreciation", median_appreciation=0.5
    )
    return summary.join(medians, "quintile")


def flood_band_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of monthly price changes by flood risk band and year.

    Bands 1 to 5 each span 20 flood score points, and band 0 holds counties without a score.
    Percentiles are exact.
    """
    sources = load_sources(spark, data_dir, ["risk_counties", "home_values"])
    score = nan_to_null("rfld_risks")
    band = 1 + sum((score >= start).cast("int") for start in FLOOD_BAND_STARTS)
    bands = get_latest_county_attributes(
        sources["risk_counties"], band.alias("flood_band")
    )
    series = prices.select_county_series(
        prices.build_region_series(sources["home_values"])
    )
    banded_series = materialize(
        series.join(bands, "fips", "left").fillna({"flood_band": 0})
    )

    n_bands = len(FLOOD_BAND_STARTS) + 2
    changes = prices.explode_non_null_changes(
        banded_series, "fips", "flood_band"
    ).withColumn("band_year", F.col("year") * n_bands + F.col("flood_band"))
    summary = changes.groupBy("band_year", "flood_band", "year").agg(
        F.count_distinct("fips").alias("n_counties"),
        F.count("*").alias("n_changes"),
        F.avg(TARGET).alias("mean_change"),
    )
    percentiles = _compute_group_percentiles(
        changes, "band_year", TARGET, p10_change=0.1, median_change=0.5, p90_change=0.9
    )
    return summary.join(percentiles, "band_year").drop("band_year")


def lagged_climate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate price change with each measure's anomaly at lags of 0 to 12 months.

    An anomaly is a value minus the county's mean for that calendar month.
    """
    county_months = load_county_histories(spark, data_dir, MEASURES)
    seasonal_window = Window.partitionBy("fips", "month")
    anomalies = county_months.select(
        "fips",
        month_index().alias("period"),
        TARGET,
        *(
            (F.col(measure) - F.avg(measure).over(seasonal_window)).alias(measure)
            for measure in MEASURES
        ),
    )
    forward_window = (
        Window.partitionBy("fips").orderBy("period").rangeBetween(0, MAX_LAG_MONTHS)
    )
    change = F.when(F.isnotnull(TARGET), F.struct("period", TARGET))
    pairs = (
        anomalies.withColumn("coming", F.collect_list(change).over(forward_window))
        .withColumn("later", F.explode("coming"))
        .selectExpr(
            "int(later.period - period) AS lag_months", f"later.{TARGET}", *MEASURES
        )
    )
    measure_aggs = [
        [
            F.lit(measure).alias("measure"),
            F.count(measure).alias("n_pairs"),
            correlation(F.col(measure), F.col(TARGET)).alias("correlation"),
        ]
        for measure in MEASURES
    ]
    measure_lags = product(MEASURES, range(MAX_LAG_MONTHS + 1))
    lag_grid = create_small_dataframe(
        spark, measure_lags, "measure string, lag_months int"
    )
    correlations = summarize(pairs, measure_aggs, by=["lag_months"])
    return lag_grid.join(correlations, lag_grid.columns, "left").fillna({"n_pairs": 0})


def wet_month_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean price change in excess of the market around each county's wettest months.

    An event is a month wetter than 99 percent of its county's months. Returns one row per offset
    from -6 to +12 months; negative offsets reveal any pre-event trend.
    """
    sources = load_sources(spark, data_dir, ["precipitation", "home_values"])
    county_window = Window.partitionBy("fips")
    n_drier = F.rank().over(county_window.orderBy("precip_inches")) - 1
    events = (
        monthly_measure(sources, "precip_inches")
        .withColumn(
            "is_event",
            100 * n_drier >= WET_PERCENTILE * F.count("*").over(county_window),
        )
        .filter("is_event")
    )

    series = prices.select_county_series(
        prices.build_region_series(sources["home_values"])
    )
    market_changes = (
        prices.explode_non_null_changes(series)
        .groupBy(month_index().alias("period"))
        .agg(F.avg(TARGET).alias("market_change"))
    )
    offset_stats = (
        prices.join_series(events, series, "fips", "inner")
        .withColumn("offset_months", F.explode(F.lit(list(EVENT_OFFSETS))))
        .withColumn("period", month_index() + F.col("offset_months"))
        # Small enough to broadcast: one row per month column in the home values.
        .join(F.broadcast(market_changes), "period")
        .withColumn(
            "excess", prices.change_at(F.col("period")) - F.col("market_change")
        )
        .filter("excess IS NOT NULL")
        .groupBy("offset_months")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("fips").alias("n_counties"),
            F.avg("excess").alias("mean_excess"),
        )
    )
    offsets = create_small_dataframe(spark, zip(EVENT_OFFSETS), "offset_months int")
    return offsets.join(offset_stats, "offset_months", "left").fillna(
        0, ["n_events", "n_counties"]
    )
