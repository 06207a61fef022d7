"""Compressed intermediate tables, written to shared storage so they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hearthcast.session import settings_changed
from hearthcast.sources import files

# Without this, Spark retains shuffle files until garbage collection triggers their cleanup.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A row can be several megabytes, so use small row groups and check their size from the first row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def append(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Append rows to a table, clean up their shuffle files, and return the full table."""
    spark = rows.sparkSession
    with settings_changed(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**_WRITE_OPTIONS).partitionBy(*partition_by).parquet(
            path, "append"
        )
    return spark.read.schema(rows.schema).parquet(path)


def keep(rows: DataFrame) -> DataFrame:
    """Persist rows until the application ends, for results that the caller will read later."""
    return append(rows, files.create_scratch_folder(rows.sparkSession))


class ScratchDir:
    """A directory for the temporary tables of a single operator step."""

    def __init__(self, folder: str):
        self._folder = folder

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        return append(rows, self.new_path())


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchDir]:
    """Yield a new scratch directory, then delete it and its tables on exit."""
    with files.staging_folder(spark, files.create_scratch_folder(spark)) as folder:
        yield ScratchDir(folder)


def create_output_dir(spark: SparkSession, folder: str) -> str:
    """Create an output directory and return its qualified path. Raise if it is not empty."""
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty; name a new folder")
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
