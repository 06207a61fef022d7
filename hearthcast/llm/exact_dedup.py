"""Exact deduplication with deterministic surrogate ids, using only DataFrame operations.

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer
surrogate id (the ``name`` column). Adjacent ids are then paired and assigned new ids in the same
way, level by level, until each text has a single id. Contents are always compared, never just
their hashes, so two texts share a final id only if they are identical.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.llm.corpus import (
    row_key,
    text_column,
    document_struct,
    flag_first_occurrence,
)
from hearthcast.llm.storage import keep, scratch_space
from hearthcast.operators.relational import union_all

BLOCK_BYTES = 1024

# A value is a hot key if it appears in more than 1 / MAX_HOT_KEYS of the sampled rows. This limits
# the broadcast to fewer than MAX_HOT_KEYS values of at most one block each.
MAX_HOT_KEYS = 8192

# Sample one in this many rows to detect hot keys.
_SAMPLE_STEP = 32

# Sentinel that pads the last pair when a text has an odd number of ids. Never assigned to a value.
_NO_SURROGATE_ID = 0


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block with its ``value``, ``position`` and the text's ``last`` index."""
    texts = docs.select(row_key(docs), text_column(docs).cast("binary").alias("bytes"))
    last_position = F.expr(
        f"CAST(greatest(length(bytes) - 1, 0) DIV {block_bytes} AS INT)"
    )
    start = F.col("position") * block_bytes + 1
    return (
        texts.withColumns({"last": last_position, "n_rows": F.lit(1).cast("long")})
        .withColumn("position", F.explode(F.sequence(F.lit(0), "last")))
        .withColumn("value", F.substring("bytes", start, F.lit(block_bytes)))
        .drop("bytes")
    )


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent surrogate ids to form the next level's values, merging duplicate rows."""
    left, right = (
        F.max(F.when(F.col("position") % 2 == side, F.col("name"))) for side in (0, 1)
    )
    pair = F.struct(
        left.alias("left"), F.coalesce(right, F.lit(_NO_SURROGATE_ID)).alias("right")
    )
    parent_positions = [
        F.shiftright(column, 1).alias(column) for column in ("position", "last")
    ]
    n_rows = F.sum(F.when(F.col("position") % 2 == 0, F.col("n_rows"))).alias("n_rows")
    return block_ids.groupBy("row_key", *parent_positions).agg(
        pair.alias("value"), n_rows
    )


def _assign_hot_key_ids(blocks: DataFrame) -> DataFrame:
    """Assign negative surrogate ids to hot keys. This affects partitioning, never the result."""
    sample = blocks.filter(F.xxhash64("row_key", "position") % _SAMPLE_STEP == 0)
    counts = sample.groupBy("value").count()
    threshold = counts.agg(F.sum("count") / MAX_HOT_KEYS).scalar()
    hot_keys = counts.filter(F.col("count") > F.greatest(threshold, F.lit(1)))
    sorted_keys = hot_keys.agg(F.sort_array(F.collect_list("value")).alias("values"))
    ranked = sorted_keys.select(F.posexplode("values").alias("rank", "value"))
    return ranked.select(
        "value", (-1 - F.col("rank")).cast("long").alias("common_name")
    )


def _assign_surrogate_ids(blocks: DataFrame) -> DataFrame:
    """Replace each ``value`` with a surrogate id (``name``) built from its hash bucket and rank.

    Hot keys already have an id. Their values are nulled out and their rows are salted across all
    buckets, so even a value that appears in a third of the rows causes no skew.
    """
    joined = blocks.join(F.broadcast(_assign_hot_key_ids(blocks)), "value", "left")
    is_rare = F.col("common_name").isNull()
    bucket_hash = F.when(is_rare, F.xxhash64("value")).otherwise(
        F.xxhash64("row_key", "position")
    )
    bucketed = joined.withColumns(
        {
            "bucket": F.shiftrightunsigned(bucket_hash, 40),
            "value": F.when(is_rare, F.col("value")),
        }
    )
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    surrogate_id = F.coalesce("common_name", F.shiftleft("bucket", 32) + rank)
    return bucketed.select(
        "row_key", "position", "last", "n_rows", surrogate_id.alias("name")
    )


def assign_text_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each ``row_key`` with its ``n_rows`` and composite text id (``level``, ``name``)."""
    with scratch_space(docs.sparkSession) as scratch:
        completed, blocks = [], _split_into_blocks(docs, block_bytes)
        for level in count():
            block_ids = scratch.store(_assign_surrogate_ids(blocks))
            completed.append(
                block_ids.filter("last = 0").withColumn("level", F.lit(level))
            )
            pending = block_ids.filter("last > 0")
            if pending.isEmpty():
                grouped = union_all(completed).groupBy("row_key", "level", "name")
                return keep(grouped.agg(F.sum("n_rows").alias("n_rows")))
            blocks = _pair_adjacent_ids(pending)


def flag_exact_duplicates(
    docs: DataFrame, *extra_cols: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and any ``extra_cols`` per row.

    Among identical texts, the row with the largest id is kept. Null and empty texts form one
    group, and null ids sort first. Duplicate rows each count towards the group size, and at most
    one of them is kept. Empty input produces an empty result.
    """
    text_id_cols = ["level", "name"]
    text_ids = assign_text_ids(docs, block_bytes)
    groups = keep(
        text_ids.groupBy(*text_id_cols)
        .agg(
            F.max("row_key.doc_id").alias("keep_id"),
            F.sum("n_rows").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    # Both sides are materialized, so Spark can split a skewed group across tasks.
    duplicates = text_ids.join(groups, text_id_cols).select(
        "row_key", "keep_id", "group_size"
    )

    keyed_docs = docs.select(row_key(docs), *extra_cols)
    doc_id = F.col("row_key.doc_id")
    keep_id = F.coalesce("keep_id", doc_id)
    return (
        flag_first_occurrence(keyed_docs)
        .join(duplicates, "row_key", "left")
        .select(
            doc_id,
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (doc_id.eqNullSafe(keep_id) & F.col("is_first_repeat")).alias("kept"),
            *keyed_docs.columns[1:],
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``flag_exact_duplicates`` flags as kept, with all their columns."""
    return (
        flag_exact_duplicates(docs, document_struct(docs))
        .filter("kept")
        .select("document.*")
    )
