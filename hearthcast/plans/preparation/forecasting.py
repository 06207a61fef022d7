"""Lagged features for forecasting a month's price change before that month begins."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthcast.functions.keys import COUNTY_MONTH
from hearthcast.operators.monthly import month_ordered_window
from hearthcast.plans.inputs import load_county_histories
from hearthcast.sources.schemas import TARGET


def _expanding_anomaly(measure: str) -> Column:
    """Return the value minus the county's mean for the same calendar month in prior years."""
    seasonal_window = Window.partitionBy("fips", "month").orderBy("year")
    return F.col(measure) - F.avg(measure).over(
        seasonal_window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _trailing_mean(column: str, n_months: int) -> Column:
    trailing_window = month_ordered_window("fips").rangeBetween(-n_months, -1)
    return F.avg(column).over(trailing_window).alias(f"{column}_{n_months}m")


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lagged price momentum and weather features for each labelled county-month.

    The panel pairs a price change with the same month's weather, which is not available at forecast
    time. To avoid leakage, these features use earlier months only. For example, a column ending in
    ``_3m`` is the mean over the three preceding calendar months, ignoring nulls.
    """
    monthly_df = load_county_histories(
        spark, data_dir, ["avg_temp_f", "precip_inches"]
    ).withColumns(
        {
            "temp_anomaly": _expanding_anomaly("avg_temp_f"),
            "precip_anomaly": _expanding_anomaly("precip_inches"),
        }
    )
    trailing_means = [
        _trailing_mean(column, n_months)
        for column in [TARGET, "temp_anomaly", "precip_anomaly"]
        for n_months in [1, 3, 12]
    ]
    return monthly_df.select(*COUNTY_MONTH, *trailing_means, TARGET).filter(
        F.isnotnull(TARGET)
    )
