"""Exact distributed row numbering for groups of any size, up to a whole table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.sources.tables import materialize


def with_row_numbers(
    df: DataFrame,
    order: Sequence[str],
    group: Sequence[str] = (),
    neighbours: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``row_no`` within each group, and the ``group_size``.

    If ``neighbours`` lists columns, their lag and lead values are added as the structs ``previous``
    and ``next``. ``order`` must be unique within a group, and ``group`` columns must not be null.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned
    evenly, regardless of group boundaries. Windows run within each partition, and per-partition
    summaries supply row offsets and lag/lead values across partition boundaries.
    """
    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*group, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*group, "_slice"]
    neighbour_values = F.struct(*neighbours)
    sort_key = F.struct(*order)

    group_window = Window.partitionBy(*group).orderBy("_slice")
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(
            F.count("*").alias("n"),
            F.min_by(neighbour_values, sort_key).alias("first"),
            F.max_by(neighbour_values, sort_key).alias("last"),
        )
        .select(
            *partition_keys,
            "n",
            (F.sum("n").over(group_window) - F.col("n")).alias("_rows_before"),
            F.sum("n").over(Window.partitionBy(*group)).alias("_size"),
            F.lag("last").over(group_window).alias("_before"),
            F.lead("first").over(group_window).alias("_after"),
        )
        .filter("_size > n")
        .drop("n")
    )

    local_window = Window.partitionBy(*partition_keys).orderBy(*order)
    new_columns = {
        "row_no": F.coalesce("_rows_before", F.lit(0))
        + F.row_number().over(local_window),
        "group_size": F.coalesce(
            "_size", F.count("*").over(Window.partitionBy(*partition_keys))
        ),
    }
    if neighbours:
        new_columns["previous"] = F.coalesce(
            F.lag(neighbour_values).over(local_window), "_before"
        )
        new_columns["next"] = F.coalesce(
            F.lead(neighbour_values).over(local_window), "_after"
        )
    # Safe to broadcast: only groups spanning partitions have offsets, at most two per partition.
    numbered_df = partitioned_df.join(
        F.broadcast(offsets_df), partition_keys, "left"
    ).withColumns(new_columns)
    return numbered_df.select(*df.columns, *new_columns)
