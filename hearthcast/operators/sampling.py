"""Deterministic hash-based sampling and splitting, independent of row order and partitioning."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.operators.ordering import with_row_numbers
from hearthcast.sources.tables import materialize

COPIES_PER_TASK = 100_000

# Draws are bucketed by their leading bits to isolate the few near a cutoff.
_BUCKET_BITS = 12


def with_random_draws(
    df: DataFrame, seed: int, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Add a uniformly distributed 64-bit hash, ``_draw``, to each row.

    Exact duplicates are numbered in ``_copy`` so they get independent draws. They are counted
    before the shuffle, and large duplicate groups are expanded again across multiple tasks.
    """
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    small_groups = counts.filter(F.col("_n") <= copies_per_task).withColumn(
        "_first", F.lit(1)
    )
    large_groups = (
        counts.filter(F.col("_n") > copies_per_task)
        .withColumn("_first", F.expr(f"explode(sequence(1, _n, {copies_per_task}))"))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_first", *df.columns
        )
    )
    copy_number = F.expr(
        f"explode(sequence(_first, least(_first + {copies_per_task - 1}, _n)))"
    )
    copies = small_groups.unionByName(large_groups).select(
        *df.columns, copy_number.alias("_copy")
    )
    return copies.withColumn("_draw", F.xxhash64(F.lit(seed), *copies.columns))


def uniform_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all rows if there are fewer."""
    sample = with_random_draws(df, seed).orderBy("_draw", *df.columns).limit(size)
    # Materialize eagerly: an operation planned on top of the limit can turn top-k into a full sort.
    return materialize(sample.select(*df.columns))


def _find_cutoff_bucket(
    counts: list[tuple[int, int]], n_needed: int
) -> tuple[int, int]:
    """Return the cutoff bucket for the lowest ``n_needed`` draws and how many to take from it."""
    for bucket, n_rows in sorted(counts):
        if n_rows >= n_needed:
            return bucket, n_needed
        n_needed -= n_rows
    return 0, 0


def exact_split(df: DataFrame, fraction: Fraction, seed: int) -> DataFrame:
    """Add a ``chosen`` flag that is true for exactly ``ceil(fraction * n)`` random rows.

    The rows with the lowest draws are selected. Only the bucket containing the cutoff needs to
    be ranked.
    """
    hashed = materialize(with_random_draws(df, seed))
    bucket = F.shiftright("_draw", 64 - _BUCKET_BITS)
    counts = hashed.groupBy(bucket).count().collect()
    cutoff, n_from_cutoff = _find_cutoff_bucket(
        counts, math.ceil(fraction * sum(n_rows for _, n_rows in counts))
    )

    assigned = hashed.filter(bucket != cutoff).select(
        *df.columns, (bucket < cutoff).alias("chosen")
    )
    ranked = with_row_numbers(
        hashed.filter(bucket == cutoff), ["_draw", "_copy", *df.columns]
    )
    return assigned.union(ranked.select(*df.columns, F.col("row_no") <= n_from_cutoff))
