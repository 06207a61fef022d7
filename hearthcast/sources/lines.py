"""Read a CSV delivery as numbered lines of raw text, prior to parsing."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthcast.sources.catalog import find_source, read_source
from hearthcast.sources.headers import FILE_KEY, parse_file_headers, with_headers
from hearthcast.sources.schemas import PANEL_SOURCES, SCHEMAS
from hearthcast.sources.tables import materialize

_SPLIT_KEY = [*FILE_KEY, "split_start"]


def read_lines(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read raw lines from ``table``, falling back to the folder's source CSV files."""
    if find_source(spark, folder, table):
        return read_source(spark, folder, table)
    paths = {
        name: location.path
        for name in PANEL_SOURCES
        if (location := find_source(spark, folder, name))
        and location.file_format == "csv"
    }
    if not paths:
        raise FileNotFoundError(f"{folder} holds neither {table} nor a source as CSV")
    return read_numbered_lines(spark, paths)


def has_declared_layout(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has ``csv_lines``, which guarantees the declared field order.

    Raw CSV files have no such guarantee and are parsed using their headers.
    """
    return find_source(spark, folder, "csv_lines") is not None


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines for parsing from ``csv_lines``, or from the CSV files with headers attached."""
    lines = read_lines(spark, folder, "csv_lines")
    return (
        lines
        if has_declared_layout(spark, folder)
        else with_headers(lines, parse_file_headers(lines))
    )


def read_numbered_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each source's files as numbered lines with the ``csv_lines`` schema.

    A large file is read in multiple splits whose starting line numbers are unknown. Lines get
    consecutive IDs within each split, and per-split offsets convert those IDs to line numbers.
    """
    source_dfs = [
        spark.read.text(path).select(
            F.lit(name).alias("source_name"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("line_text"),
        )
        for name, path in paths.items()
    ]
    raw_df = reduce(DataFrame.union, source_dfs)
    # The IDs depend on input partitioning, so materialize them before two plan branches use them.
    lines = materialize(raw_df.withColumn("id", F.monotonically_increasing_id()))

    splits = lines.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("n"), F.max("id").alias("last_id")
    )
    global_window = Window.orderBy(*_SPLIT_KEY)
    file_window = Window.partitionBy(*FILE_KEY).orderBy(*_SPLIT_KEY)
    offsets = splits.select(
        *_SPLIT_KEY,
        (F.sum("n").over(global_window) - F.col("last_id")).alias("to_line_id"),
        (F.sum("n").over(file_window) - F.col("last_id")).alias("to_line_no"),
    )
    number_cols = {
        "line_id": F.expr("id + to_line_id"),
        "line_no": F.expr("int(id + to_line_no)"),
    }
    numbered_df = lines.join(materialize(offsets), _SPLIT_KEY).withColumns(number_cols)
    return numbered_df.select(*SCHEMAS["csv_lines"].names)
