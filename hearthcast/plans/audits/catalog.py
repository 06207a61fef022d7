"""Schema and completeness audits of the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.operators.profiling import count_missing_values
from hearthcast.sources.catalog import load_sources, register_sources
from hearthcast.sources.schemas import PUBLISHED_SOURCES
from hearthcast.sources.tables import create_small_dataframe

# Maps Spark SQL types to the type names in the publisher's data dictionary.
_DICTIONARY_TYPES = {"string": "String", "bigint": "Integer", "double": "Double"}


def source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the eight sources as views and report row and missing-value counts per column.

    Raises an error listing the missing columns if a source lacks any of its declared columns.
    """
    sources = load_sources(spark, data_dir, PUBLISHED_SOURCES)
    register_sources(sources)
    return count_missing_values(sources).withColumn(
        "all_missing", F.col("n_missing") == F.col("n_rows")
    )


def risk_dictionary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hazard table's schema with the publisher's data dictionary.

    Returns one row per field on either side, ignoring case and surrounding spaces when matching.
    ``status`` is ``undocumented``, ``not_delivered``, ``type_differs`` or ``ok``.
    """
    sources = load_sources(spark, data_dir, ["risk_counties", "risk_dictionary"])
    risks = sources["risk_counties"]
    documented_fields = (
        sources["risk_dictionary"]
        .groupBy(F.lower(F.trim("field_name")).alias("field"))
        .agg(
            F.count("*").alias("n_entries"),
            F.max_by("field_type", "sort_no").alias("documented_type"),
        )
    )
    types = [
        (name, _DICTIONARY_TYPES.get(dtype, dtype)) for name, dtype in risks.dtypes
    ]
    actual_fields = create_small_dataframe(
        spark, types, "field string, actual_type string"
    ).join(
        count_missing_values({"risk_counties": risks}).selectExpr(
            "column_name AS field", "n_missing"
        ),
        "field",
    )
    status = (
        F.when(F.isnull("n_entries"), "undocumented")
        .when(F.isnull("actual_type"), "not_delivered")
        .when(F.col("documented_type") == F.col("actual_type"), "ok")
        .otherwise("type_differs")
    )
    fields = documented_fields.join(actual_fields, "field", "full")
    return fields.withColumn("status", status).fillna({"n_entries": 0})
