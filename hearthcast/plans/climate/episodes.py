"""Missing-month imputation and dry spell detection for county climate series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthcast.functions.keys import COUNTY_MONTH, state_code
from hearthcast.functions.months import month_index, month_start
from hearthcast.operators.climate import monthly_measure
from hearthcast.operators.monthly import fill_month_gaps, month_ordered_window
from hearthcast.operators.relational import lookup_join
from hearthcast.sources.catalog import load_sources, read_source
from hearthcast.sources.tables import materialize

# A month is dry below this fraction of its mean precipitation; a spell needs this many in a row.
DRY_THRESHOLD_RATIO = 0.75
MIN_SPELL_MONTHS = 3

_STATE_MONTH = ["state", "year", "month"]


def temperature_gap_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the average temperature for each missing month within a county's series.

    A missing month has no panel row, so the model cannot use its price change. The estimate is the
    county's mean for that calendar month plus the mean anomaly of the reporting counties in the
    same state.
    """
    observed = monthly_measure(
        load_sources(spark, data_dir, ["avg_temperature"]), "avg_temp_f"
    )
    county_months = materialize(
        fill_month_gaps(observed, "fips", "avg_temp_f")
        .withColumn(
            "usual_f", F.avg("avg_temp_f").over(Window.partitionBy("fips", "month"))
        )
        .withColumn("state", state_code(F.col("fips")))
    )
    anomaly = F.col("avg_temp_f") - F.col("usual_f")
    state_anomalies = county_months.groupBy(*_STATE_MONTH).agg(
        F.count(anomaly).alias("n_reporting"), F.avg(anomaly).alias("state_anomaly_f")
    )
    return lookup_join(
        county_months.filter("avg_temp_f IS NULL"), state_anomalies, _STATE_MONTH
    ).selectExpr(
        *COUNTY_MONTH,
        "usual_f",
        "n_reporting",
        "state_anomaly_f",
        "usual_f + coalesce(state_anomaly_f, 0) AS estimate_f",
    )


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each county's runs of three or more dry months and their precipitation deficit.

    These are observed droughts, whereas the panel's drought severity is one modelled value per
    county. Negative readings are ignored, and a missing month ends a spell.
    """
    valid_readings = read_source(spark, data_dir, "precipitation").filter(
        "precip_inches >= 0"
    )
    county_months = monthly_measure({"precipitation": valid_readings}, "precip_inches")
    baseline = F.avg("precip_inches").over(Window.partitionBy("fips", "month"))
    # Round so that floating-point summation order cannot misclassify a reading at the threshold.
    dry_months = county_months.withColumn("usual", baseline).filter(
        f"precip_inches < round({DRY_THRESHOLD_RATIO} * usual, 9)"
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    spell_id = month_index() - F.row_number().over(month_ordered_window("fips"))
    return (
        dry_months.withColumn("spell", spell_id)
        .groupBy("fips", "spell")
        .agg(
            month_start(F.min(month_index())).alias("first_month"),
            month_start(F.max(month_index())).alias("last_month"),
            F.count("*").cast("int").alias("n_months"),
            F.sum(F.col("usual") - F.col("precip_inches")).alias("deficit_inches"),
        )
        .filter(F.col("n_months") >= MIN_SPELL_MONTHS)
        .drop("spell")
    )
