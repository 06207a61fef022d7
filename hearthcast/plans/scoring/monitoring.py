"""Jobs that monitor yearly feature drift and interval coverage for the latest checkpoint."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthcast.model.features import FEATURES, with_features
from hearthcast.model.scoring import score
from hearthcast.operators.percentiles import exact_percentiles
from hearthcast.plans.inputs import load_panel_and_network
from hearthcast.sources.schemas import PANEL_FEATURES, TARGET
from hearthcast.sources.tables import materialize, create_small_dataframe

# Twelve bins of half a standard deviation (the outer two are unbounded), plus one for nulls.
_LOWEST_BIN, _HIGHEST_BIN, _MISSING_BIN = -6, 5, 6
_BINS = list(range(_LOWEST_BIN, _MISSING_BIN + 1))

# Added to every count to avoid log(0) for empty bins.
_SMOOTHING = 0.5

INTERVAL_PERCENTS = [50, 80, 95]


def _bin_index(feature: str, center: float, spread: float) -> Column:
    raw_bin = F.floor(2 * (F.col(feature) - center) / spread)
    clamped_bin = F.least(F.greatest(raw_bin, F.lit(_LOWEST_BIN)), F.lit(_HIGHEST_BIN))
    return F.when(F.isnull(feature), _MISSING_BIN).otherwise(clamped_bin).alias(feature)


def _smoothed_proportion(count_col: str) -> Column:
    smoothed = F.col(count_col) + _SMOOTHING
    return smoothed / F.sum(smoothed).over(Window.partitionBy("feature", "year"))


def feature_drift(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Measure each year's feature drift relative to all prior years.

    ``psi`` is the population stability index over bins based on the checkpoint's scaling. It is 0
    for identical distributions, and values above about 0.25 indicate significant drift.

    Prior years are reweighted to match the year's mix of months, so seasonality in a partial year
    is not reported as drift. ``n_rows`` and ``n_earlier`` only count rows from the calendar months
    present in both periods.
    """
    panel, checkpoint = load_panel_and_network(spark, data_dir, model)
    bins = map(
        _bin_index, FEATURES, checkpoint.scaling.centers, checkpoint.scaling.spreads
    )
    group_keys = ["feature", "year", "month"]
    counts = (
        with_features(panel)
        .select("year", "month", *bins)
        .unpivot(["year", "month"], PANEL_FEATURES, "feature", "bin")
        .groupBy(*group_keys, "bin")
        .count()
    )
    histograms = counts.groupBy(*group_keys).agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts"),
        F.sum("count").alias("in_month"),
    )
    cumulative_window = Window.partitionBy("feature", "month", "bin").orderBy("year")
    bin_stats = (
        histograms.withColumn("bin", F.explode(F.lit(_BINS)))
        .withColumn("n", F.expr("coalesce(counts[bin], 0)"))
        .withColumns(
            {
                f"{c}_earlier": F.sum(c).over(cumulative_window) - F.col(c)
                for c in ("n", "in_month")
            }
        )
        .filter("in_month_earlier > 0")
        .groupBy("feature", "year", "bin")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_earlier").alias("n_earlier"),
            F.expr("sum(n_earlier / in_month_earlier * in_month)").alias("expected"),
        )
        .withColumns(
            {
                "share": _smoothed_proportion("n"),
                "expected_share": _smoothed_proportion("expected"),
            }
        )
    )
    return bin_stats.groupBy("feature", "year").agg(
        F.sum("n").alias("n_rows"),
        F.sum("n_earlier").alias("n_earlier"),
        F.expr("sum((share - expected_share) * ln(share / expected_share))").alias(
            "psi"
        ),
    )


def prediction_intervals(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Calibrate each year's prediction intervals on the previous year, and measure their coverage.

    ``margin`` is the given percentile of the previous year's absolute errors, and ``coverage`` is
    the percentage of the current year's rows within that margin. Coverage matches the nominal
    ``percent`` as long as the error distribution is stable.
    """
    panel, checkpoint = load_panel_and_network(spark, data_dir, model)
    scored_df = score(panel.filter(F.isnotnull(TARGET)), checkpoint)
    errors = materialize(
        scored_df.selectExpr("year", f"abs(prediction - {TARGET}) AS error")
    )

    fractions = [percent / 100 for percent in INTERVAL_PERCENTS]
    percentiles_by_year = exact_percentiles(errors, "year", "error", fractions)
    margins = create_small_dataframe(
        spark,
        [
            (year + 1, percent, margin)
            for year, percentiles in percentiles_by_year.items()
            for percent, margin in zip(INTERVAL_PERCENTS, percentiles, strict=True)
        ],
        "year int, percent int, margin double",
    )
    # The margins are small enough to broadcast: three rows per calendar year.
    return (
        errors.join(F.broadcast(margins), "year")
        .groupBy(*margins.columns)
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("100 * count_if(error <= margin) / count(*)").alias("coverage"),
        )
    )
