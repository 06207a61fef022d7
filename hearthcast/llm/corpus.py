"""Corpus table readers and the row key used to join results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def doc_id_column(docs: DataFrame) -> Column:
    return docs["doc_id"].cast("long").alias("doc_id")


def text_column(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"], F.lit("")).alias("text")


def row_key(docs: DataFrame) -> Column:
    """Build a join key from ``doc_id`` and a text hash that disambiguates duplicate or null ids.

    The key is a struct so that joins also match null ids. Its fields are nullable to match the
    schema of a materialized key; otherwise a join would add a cast and a second shuffle.
    """
    return (
        F.struct(doc_id_column(docs), F.xxhash64(text_column(docs)))
        .cast(ROW_KEY_TYPE)
        .alias("row_key")
    )


def document_struct(docs: DataFrame) -> Column:
    """Nest all columns in a ``document`` struct to avoid column name collisions."""
    return F.struct(docs["*"]).alias("document")


def flag_first_occurrence(df: DataFrame) -> DataFrame:
    """Flag one row per ``row_key``. A later join on that key can reuse the shuffle."""
    # Filtering on row_number() would make Spark add a sort of all rows before the shuffle.
    previous_key = F.lag("row_key").over(
        Window.partitionBy("row_key").orderBy("row_key")
    )
    return df.withColumn("is_first_repeat", previous_key.isNull())
