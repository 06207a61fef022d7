"""Read and write output and intermediate tables. Every table is a plain Parquet directory."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from hearthcast.sources import files


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _to_arrow_table(rows: Iterable[Sequence[Any]], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame whose size is known to the optimizer."""
    schema = to_struct_type(schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table with columns in schema order, or return an empty DataFrame if it is missing."""
    schema = to_struct_type(schema)
    if not files.exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table with ``rows`` and return a DataFrame backed by the written files."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned(rows: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite the entire table, partitioning it by ``partition_column``."""
    # Set explicitly: the session may use dynamic mode, which keeps partitions not being written.
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_column)


def write_record(
    spark: SparkSession, path: str, row: Sequence[Any], schema: StructType
) -> None:
    """Write one row to a single Parquet file without the overhead of a Spark job."""
    buffer = io.BytesIO()
    pq.write_table(_to_arrow_table([row], schema), buffer, use_dictionary=False)
    files.write_bytes(spark, path, buffer.getvalue())


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage so that it survives executor loss."""
    return write_table(rows, f"{files.create_scratch_folder(rows.sparkSession)}/rows")


@contextmanager
def temporarily_stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the context exits."""
    spark = rows.sparkSession
    with files.staging_folder(spark, files.create_scratch_folder(spark)) as staging_dir:
        yield write_table(rows, f"{staging_dir}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_distinct_years(rows: DataFrame) -> list[int]:
    return sorted(row.year for row in rows.select("year").distinct().collect())


class YearPartitionedTable:
    """A year-partitioned table with per-partition overwrites. Supports only a single writer."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self._marker_path = f"{path}/_SUCCESS"
        self._log_path = f"{path}/_merge_log.json"

    def is_written(self) -> bool:
        """Return whether ``write`` or ``mark_written`` has marked the table as complete."""
        return files.exists(self.spark, self._marker_path)

    def mark_written(self) -> None:
        """Mark the table as complete once ``write_years`` has written every partition."""
        if not self.is_written():
            files.write_bytes(self.spark, self._marker_path, b"")

    def is_being_merged(self) -> bool:
        """Return whether a staged merge is running or was interrupted, so rows may be missing."""
        return bool(self._read_log()["staged"])

    def stored_years(self) -> set[int]:
        names = files.list_names(self.spark, self.path)
        return {
            int(name.removeprefix("year="))
            for name in names
            if name.startswith("year=")
        }

    def read(self) -> DataFrame:
        return read_table(self.spark, self.path, self.schema)

    def write(self, rows: DataFrame, gather_years: bool = True) -> None:
        """Overwrite the entire table.

        ``gather_years=False`` skips the shuffle, so each task writes one file per year it holds.
        """
        output_df = (
            self._by_year(rows) if gather_years else rows.select(*self.schema.names)
        )
        write_partitioned(output_df, self.path, "year")

    def write_years(self, rows: DataFrame) -> None:
        """Overwrite only the year partitions present in ``rows``."""
        self._overwrite_years(self._by_year(rows))

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the affected year partitions with ``merge_fn(existing_df, changes_df)``.

        ``merge_fn`` must be idempotent so that an interrupted merge can be retried. A partition is
        skipped if its changes match the ones last applied to it.
        """
        applied_checksums = self._publish_staged()
        with cached(changes_df):
            checksums = _compute_year_checksums(changes_df)
            years = [
                int(year)
                for year in checksums
                if checksums[year] != applied_checksums.get(year)
            ]
            if years:
                year_filter = F.col("year").isin(years)
                merged_df = merge_fn(
                    self.read().where(year_filter), changes_df.where(year_filter)
                )
                self._replace_years(merged_df, years, applied_checksums | checksums)

    def _replace_years(
        self, rows: DataFrame, years: list[int], checksums: dict[str, str]
    ) -> None:
        """Replace year partitions so that an interrupted write can be recovered.

        Spark deletes a partition before moving its replacement in, so a failure in between would
        lose data. If any target partition exists, the new rows are staged and logged first, which
        lets the next merge finish the replacement.
        """
        if self.stored_years().isdisjoint(years):
            self.write_years(rows)
            self._write_log(checksums)
            return
        with files.staging_folder(self.spark, f"{self.path}/_staged") as staging_dir:
            self._by_year(rows).write.parquet(staging_dir, mode="append")
            self._write_log(checksums, staging_dir)
            self._publish_staged()

    def _publish_staged(self) -> dict[str, str]:
        """Commit any staged rows and return the checksum of each year's last applied changes."""
        log = self._read_log()
        if log["staged"]:
            self._overwrite_years(
                self.spark.read.schema(self.schema).parquet(log["staged"])
            )
            self._write_log(log["digests"])
        return log["digests"]

    def _read_log(self) -> dict[str, Any]:
        return files.read_json(self.spark, self._log_path) or {
            "staged": None,
            "digests": {},
        }

    def _write_log(
        self, checksums: dict[str, str], staging_dir: str | None = None
    ) -> None:
        files.write_json(
            self.spark, self._log_path, {"staged": staging_dir, "digests": checksums}
        )

    def _by_year(self, rows: DataFrame) -> DataFrame:
        # Unlike repartition, rebalance splits a skewed year across multiple write tasks.
        return rows.select(*self.schema.names).hint("rebalance", "year")

    def _overwrite_years(self, rows: DataFrame) -> None:
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy="year")


def _compute_year_checksums(rows: DataFrame) -> dict[str, str]:
    """Compute an order-independent checksum of each year's rows."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    null_flags = ", ".join(f"isnull({column})" for column in rows.columns)
    checksum = F.expr(f"sum(CAST(xxhash64(*, {null_flags}) AS DECIMAL(20, 0)))")
    return {
        str(year): str(total)
        for year, total in rows.groupBy("year").agg(checksum).collect()
    }
