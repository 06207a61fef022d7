"""Tables with one folder per batch, so write cost depends only on the size of the batch."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthcast.sources import files
from hearthcast.sources.tables import (
    YearPartitionedTable,
    to_struct_type,
    create_small_dataframe,
)

# A folder holds a single batch or, after compaction, all batches up to and including its ID.
_BATCH_DIR_PATTERN = re.compile(r"batch=(through-)?(\d+)")


class BatchTable:
    """A table partitioned by batch, then year. ``resolve`` merges rows across batches on read.

    A replayed batch overwrites its own folder, and partially written batches are ignored on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        resolve: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.path = path
        self.schema = to_struct_type(schema)
        self._resolve = resolve

    def is_written(self) -> bool:
        return bool(self._parts())

    def add(self, df: DataFrame, batch_id: int, gather_years: bool = True) -> DataFrame:
        """Write a batch and read it back. Rows must already be resolved within the batch."""
        partition = self._part(f"batch={batch_id}")
        partition.write(df, gather_years)
        return partition.read()

    def read(self, before: float = float("inf")) -> DataFrame:
        """Read the table, including only batches with an ID less than ``before``."""
        paths = [partition.path for partition in self._parts(before).values()]
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        df = reader.parquet(*paths).select(*self.schema.names)
        return self._resolve(df).select(*self.schema.names) if len(paths) > 1 else df

    def compact(self) -> None:
        """Compact all batches into one folder, except the latest, which may still be replayed.

        Superseded folders are never read again, and the table's owner may delete them.
        """
        *earlier_ids, latest_id = sorted(self._parts()) or [0]
        if len(earlier_ids) > 1:
            self._part(f"batch=through-{earlier_ids[-1]}").write(
                self.read(before=latest_id)
            )

    def _part(self, name: str) -> YearPartitionedTable:
        return YearPartitionedTable(self.spark, f"{self.path}/{name}", self.schema)

    def _parts(self, before: float = float("inf")) -> dict[int, YearPartitionedTable]:
        """Return fully written partitions keyed by last batch ID, back to the latest compaction."""
        matches = filter(
            None,
            map(_BATCH_DIR_PATTERN.fullmatch, files.list_names(self.spark, self.path)),
        )
        newest_first = sorted(
            ((int(match[2]), bool(match[1]), match[0]) for match in matches)
        )[::-1]
        partitions = {}
        for batch_id, is_compacted, name in newest_first:
            if batch_id < before and (partition := self._part(name)).is_written():
                partitions[batch_id] = partition
                if is_compacted:
                    break
        return partitions
