"""Prefix sums over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.sources.tables import materialize


def with_prefix_sum(
    df: DataFrame,
    group: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` per group, sorted by bucket and order.

    A window partitioned by group alone would sort a large group in a single task. Instead, each
    bucket is sorted separately and offset by the total of the preceding buckets. ``group`` and
    ``bucket`` must not contain nulls.
    """
    df = df.withColumn("_bucket", bucket)
    bucket_keys = [*group, "_bucket"]
    totals_df = df.groupBy(*bucket_keys).agg(F.sum(value).alias("_total"))
    running_total = F.sum("_total").over(Window.partitionBy(*group).orderBy("_bucket"))
    offsets_df = materialize(
        totals_df.select(
            *bucket_keys, (running_total - F.col("_total")).alias("_start")
        )
    )

    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("_start") + F.sum(value).over(bucket_window) - value
    return (
        df.join(offsets_df, bucket_keys)
        .withColumn("before", prefix_sum)
        .drop("_bucket", "_start")
    )
