"""Validation and profiling reports for CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.csv_fields import is_null_token, split_fields
from hearthcast.sources import deliveries, files
from hearthcast.sources.deliveries import LINE_STATUSES
from hearthcast.sources.lines import read_delivery
from hearthcast.sources.tables import materialize, write_table

# Patterns for the value types that type inference detects, in addition to null and "other".
_TYPE_PATTERNS = {
    "whole": r"\A-?[0-9]++\z",
    "decimal": r"\A-?[0-9]++\.[0-9]++\z",
    "date": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def csv_delivery_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each delivered file's valid, skipped and invalid lines by status.

    Writes ``delivery_report`` and copies invalid lines unchanged to ``quarantine``. If a file's
    header is missing a required column, its lines are counted as ``bad_field_count``.
    """
    folder = files.resolve_output_folder(spark, out_dir)
    parsed = deliveries.parse_all(read_delivery(spark, data_dir))
    # Keep one row per invalid line and aggregate each file's remaining lines into counts.
    line_counts = materialize(
        deliveries.nullify_unless_invalid(parsed, "line_id", "line_no", "line_text")
        .groupBy(*deliveries.LINE_COLUMNS, "verdict")
        .agg(F.count("*").alias("n"))
    )
    deliveries.write_quarantine(line_counts, f"{folder}/quarantine/csv_lines")
    remapped_counts = line_counts.replace("bad_header", "bad_field_count", "verdict")
    report = remapped_counts.groupBy("source_name", "file_name").agg(
        F.sum("n").alias("n_lines"),
        *(
            F.expr(f"sum(IF(verdict = '{name}', n, 0)) AS n_{name}")
            for name in LINE_STATUSES
        ),
        F.min("line_no").alias("first_bad_line"),
    )
    return write_table(report, f"{folder}/delivery_report")


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all its values, and count the values of each type.

    The counts show why a column was not inferred as numeric. Column names come from each source's
    first header. Repeated headers and lines with a different field count are excluded.
    """
    lines = read_delivery(spark, data_dir).drop("header")
    headers = (
        lines.filter("line_no = 1")
        .groupBy("source_name")
        .agg(F.min_by("line_text", "line_id").alias("header"))
        .withColumn("names", split_fields(F.col("header")))
    )
    # Small enough to broadcast: one header for each of the six sources.
    widths = F.broadcast(
        headers.select("source_name", "header", F.size("names").alias("width"))
    )
    values = (
        deliveries.with_fields(lines.join(widths, "source_name"))
        .filter("line_text <> header AND size(fields) = width")
        .select("source_name", F.posexplode("fields").alias("pos", "value"))
    )

    value_type = F.when(is_null_token(F.col("value")), "null")
    for name, pattern in _TYPE_PATTERNS.items():
        value_type = value_type.when(F.col("value").rlike(pattern), name)
    type_names = ["null", *_TYPE_PATTERNS, "other"]
    type_counts = (
        values.withColumn("shape", value_type.otherwise("other"))
        .groupBy("source_name", "pos")
        .agg(
            *(
                F.count_if(F.col("shape") == name).alias(f"n_{name}")
                for name in type_names
            )
        )
    )

    inferred_type = (
        F.when(F.expr("n_whole > 0 AND n_decimal + n_date + n_other = 0"), "bigint")
        .when(F.expr("n_decimal > 0 AND n_date + n_other = 0"), "double")
        .when(F.expr("n_date > 0 AND n_whole + n_decimal + n_other = 0"), "date")
        .otherwise("string")
    )
    columns = headers.select(
        "source_name", F.posexplode("names").alias("pos", "column_name")
    )
    return (
        columns.join(type_counts, ["source_name", "pos"], "left")
        .fillna(0)
        .withColumns({"pos": F.col("pos") + 1, "inferred_type": inferred_type})
        .withColumnRenamed("pos", "position")
    )
