"""Skew-tolerant joins, unions and deduplication."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hearthcast.sources.tables import materialize, create_small_dataframe

# Approximate row count at or above which a key is treated as hot.
HOT_KEY_THRESHOLD = 100_000

# Caps the broadcast size of a lookup join. Hot keys that do not fit are shuffled instead, with the
# same result. At the default row size, each such key accounts for at most 1 in 20,000 rows.
MAX_BROADCAST_BYTES = 20_000_000
DEFAULT_ROW_BYTES = 1000

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_ROWS = 100

# Target number of narrow rows to sort per task.
ROWS_PER_TASK = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_packed_rows(df: DataFrame, key: str, n_unpacked: int) -> DataFrame:
    """Repartition packed rows by key, with enough partitions for ``n_unpacked`` unpacked rows.

    Spark sizes tasks by compressed shuffle bytes, which greatly underestimates the unpacked size.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(n_unpacked / ROWS_PER_TASK), n_cores), key)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the greatest row by ``order`` for each key, plus any per-key ``aggregates``.

    Uses an aggregation instead of a window, so duplicates are combined before the shuffle.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *aggregates)
        .select("*", "_latest.*")
        .drop("_latest")
    )


def _find_hot_keys(
    df: DataFrame, keys: list[str], hot_key_rows: int, limit: int
) -> list[Row]:
    fraction = min(_SAMPLED_ROWS / hot_key_rows, 1.0)
    counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    hot_keys = counts.filter(f"count >= {fraction * hot_key_rows}").orderBy(
        F.desc("count")
    )
    return hot_keys.limit(limit).drop("count").collect()


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_key_rows: int = HOT_KEY_THRESHOLD,
    row_bytes: int = DEFAULT_ROW_BYTES,
    store_lookup: bool = True,
) -> DataFrame:
    """Left-join a possibly skewed DataFrame to a lookup of any size that is unique on ``keys``.

    Hot keys, which may be null, are detected by eager sampling. Their rows avoid the shuffle by
    using a broadcast join against only the matching lookup rows. All other rows use a sort-merge
    join. Sampling affects only the join strategy, never the result.
    ``row_bytes`` is the maximum size of a lookup row. Disable ``store_lookup`` for a lookup
    that is cheaper to read twice than to materialize and reshuffle.
    """
    keys = list(keys)
    hot_keys = _find_hot_keys(df, keys, hot_key_rows, MAX_BROADCAST_BYTES // row_bytes)
    if not hot_keys:
        return df.join(lookup.hint("merge"), keys, "left")

    # Both join branches read the lookup, which could otherwise recompute a chain of joins.
    if store_lookup:
        lookup = materialize(lookup)
    # Compare keys as structs for null-safe equality.
    hot_keys_df = create_small_dataframe(
        df.sparkSession, hot_keys, df.select(*keys).schema
    )
    hot_keys_df = F.broadcast(hot_keys_df.select(F.struct(*keys).alias("_hot_key")))
    is_hot = F.struct(*keys) == F.col("_hot_key")
    hot_lookup = F.broadcast(lookup.join(hot_keys_df, is_hot, "left_semi"))
    hot_rows = df.join(hot_keys_df, is_hot, "left_semi").join(hot_lookup, keys, "left")
    other_rows = df.join(hot_keys_df, is_hot, "left_anti").join(
        lookup.hint("merge"), keys, "left"
    )
    return other_rows.unionByName(hot_rows)
