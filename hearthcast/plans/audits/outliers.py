"""Detects temperature outliers and corrects readings that were reported in Celsius."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.keys import COUNTY_MONTH
from hearthcast.functions.months import MONTHS_OF_YEAR
from hearthcast.operators.climate import packed_measure, filter_valid_readings
from hearthcast.operators.monthly import select_month_values
from hearthcast.operators.relational import lookup_join, union_all
from hearthcast.sources.catalog import Sources, load_sources
from hearthcast.sources.schemas import SOURCE_BY_MEASURE, TEMPERATURES

# Maximum plausible deviation from the county's median for the calendar month.
TOLERANCE_F = 15


def _find_temperature_outliers(sources: Sources, measure: str) -> DataFrame:
    # The median is robust to outliers and only needs to sort one value per year.
    median_exprs = ", ".join(
        f"round(median({measure}[{m - 1}]), 6)" for m in MONTHS_OF_YEAR
    )
    medians = (
        packed_measure(sources, measure)
        .groupBy("fips")
        .agg(F.expr(f"array({median_exprs}) AS typical_f"))
    )
    source = SOURCE_BY_MEASURE[measure]
    readings = filter_valid_readings(sources[source], measure).select(
        F.lit(source).alias("source_name"),
        *COUNTY_MONTH,
        F.col(measure).alias("reading"),
    )
    joined = select_month_values(
        lookup_join(readings, medians, ["fips"]), ["typical_f"]
    )
    return joined.filter(f"abs(reading - typical_f) > {TOLERANCE_F}")


def suspect_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List readings that deviate too far from their county's median for the calendar month.

    The ``verdict`` is ``celsius`` if converting the reading brings it within tolerance, with the
    converted value in ``repaired_f``; otherwise it is ``outlier``. ``n_rows`` counts occurrences.
    """
    sources = load_sources(spark, data_dir, map(SOURCE_BY_MEASURE.get, TEMPERATURES))
    outliers = union_all(
        _find_temperature_outliers(sources, measure) for measure in TEMPERATURES
    )
    converted_f = F.col("reading") * 9 / 5 + 32
    is_celsius = F.abs(converted_f - F.col("typical_f")) <= TOLERANCE_F
    return (
        outliers.groupBy("source_name", *COUNTY_MONTH, "reading", "typical_f")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("verdict", F.when(is_celsius, "celsius").otherwise("outlier"))
        .withColumn("repaired_f", F.when(is_celsius, converted_f))
    )
