"""Run streams in micro-batches with exactly-once semantics.

On restart, Spark replays the last batch with the same ID, so every batch write must be idempotent.
Late rows must never be dropped, so no stream uses a watermark. State is therefore unbounded and is
kept in persisted tables that each batch only adds to.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.sources.batch_tables import BatchTable
from hearthcast.sources.catalog import read_source_stream
from hearthcast.sources.tables import read_table, write_table


@dataclass(frozen=True)
class Pace:
    """Streaming query options. By default, the query processes all available data and stops."""

    every: str | None = (
        None  # trigger interval, e.g. "5 minutes"; keeps the stream running
    )
    files_per_batch: int = 10_000
    compact: bool = False  # compact the stored batches into one after the stream ends


def open_source_stream(
    spark: SparkSession, data_dir: str, source: str, options: Pace
) -> DataFrame:
    """Read a source as a stream, in file arrival order."""
    return read_source_stream(
        spark, data_dir, source, maxFilesPerTrigger=options.files_per_batch
    )


def run_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    path: str,
    options: Pace,
    *tables_to_compact: BatchTable,
) -> None:
    """Call ``write_batch`` on each micro-batch, checkpointing to ``{path}_progress``."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(write_batch).trigger(**trigger)
    writer.option("checkpointLocation", f"{path}_progress").start().awaitTermination()
    if options.compact:
        for table in tables_to_compact:
            table.compact()


def update_running_totals(
    sums_df: DataFrame, keys: Sequence[str], batch_id: int, state_dir: str
) -> DataFrame:
    """Add one batch's sums to a small table of running totals and return the updated totals.

    Batches alternate between two directories, so a replayed batch reads the same previous totals.
    """
    previous_df = read_table(
        sums_df.sparkSession, f"{state_dir}/{(batch_id - 1) % 2}", sums_df.schema
    )
    sum_exprs = (
        F.sum(column).alias(column) for column in sums_df.columns if column not in keys
    )
    totals_df = previous_df.unionByName(sums_df).groupBy(*keys).agg(*sum_exprs)
    return write_table(totals_df, f"{state_dir}/{batch_id % 2}")
