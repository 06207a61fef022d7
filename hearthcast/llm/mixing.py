"""Mixes sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a word budget, which is first filled with as many full epochs as fit. For the
remainder, every document gets an exponential sampling key scaled by its quality, and documents are
selected in key order until their cumulative size reaches the budget. The result is a weighted
sample without replacement that favors higher-quality documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.corpus import row_key, text_column, document_struct
from hearthcast.llm.prefix_sums import with_prefix_sum
from hearthcast.llm.storage import keep, get_shuffle_partitions
from hearthcast.llm.words import Words, map_texts
from hearthcast.operators.ordering import with_row_numbers

# Minimum sampling weight relative to a clean document, even for a document with no letters.
MIN_QUALITY = 0.05

_KEYS_PER_BUCKET = 1_000_000

# Treat every non-ASCII byte as part of a letter to avoid penalizing any script.
_SPACE, _LETTER, _OTHER = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _SPACE
            if byte.isspace()
            else _LETTER if byte.isalpha() or not byte.isascii() else _OTHER
        )
        for byte in (bytes([value]) for value in range(256))
    ],
    np.uint8,
)


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``scale`` times the corpus word count, up to ``max_epochs`` per source."""

    scale: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0


def _compute_size_and_quality(texts: pa.Array) -> pa.Array:
    """Return each text's word count and quality, the squared fraction of letters in its words."""
    words = Words(texts)
    counts = words.count_bytes(_BYTE_CLASSES)
    letter_ratio = counts[:, _LETTER] / np.maximum(
        counts[:, _LETTER] + counts[:, _OTHER], 1
    )
    metrics = [np.diff(words.offsets), np.maximum(letter_ratio**2, MIN_QUALITY)]
    return pa.StructArray.from_arrays(metrics, ["size", "quality"])


def _source_key(df: DataFrame) -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(df["source"].cast("string").alias("source")).alias("source_key")


def _with_sampling_keys(docs: DataFrame, seed: int, *extra_cols: Column) -> DataFrame:
    metrics = map_texts(
        text_column(docs), _compute_size_and_quality, "size long, quality double"
    )
    scored = docs.select(
        row_key(docs), _source_key(docs), metrics.alias("measures"), *extra_cols
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_key"), 12) + 0.5
    ) / 2.0**52
    sampling_key = -F.log(uniform) / F.col("measures.quality")
    return scored.select("*", "measures.*", sampling_key.alias("key")).drop("measures")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to sources round-robin, in code point order with nulls last."""
    sources = docs.select(docs["source"].cast("string")).distinct()
    numbered = with_row_numbers(
        sources.withColumn("is_null", F.isnull("source")), ["is_null", "source"]
    )
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("row_no") - 1) % len(weights)
    ]
    return numbered.select("source", weight.alias("weight"))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess whenever sources reach their cap."""
    cap = F.col("source_size") * float(config.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        total, capped, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        updated = (
            (config.scale * total - capped) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if updated <= words_per_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, cap)
            )
        words_per_weight = updated


def _build_sampling_plan(
    keyed_docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's target, full ``epochs`` and ``last_key`` cutoff for the remainder."""
    sizes = keyed_docs.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(_source_key(weights)).agg(F.max("weight").alias("weight"))
    weighted = sizes.join(weights, "source_key", "left")
    sources = _with_targets(
        keep(weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))), config
    ).withColumn(
        "epochs", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    )

    n_buckets = max(
        keyed_docs.count() // _KEYS_PER_BUCKET,
        get_shuffle_partitions(keyed_docs.sparkSession),
    )
    # Increases monotonically with the key and spreads keys of any quality over many buckets.
    bucket = F.floor(n_buckets * F.col("key") / (1 + F.col("key")))
    size_by_key = keyed_docs.groupBy("source_key", "key").agg(
        F.sum("size").alias("size")
    )
    cumulative = with_prefix_sum(
        size_by_key, ["source_key"], bucket, ["key"], F.col("size")
    )
    # Include the document that crosses the budget if more than half of it fits.
    fits_budget = F.expr("before + size / 2 < target - epochs * source_size")
    sampled = cumulative.join(sources, "source_key").filter(fits_budget)
    last_keys = sampled.groupBy("source_key").agg(F.max("key").alias("last_key"))
    return keep(sources.join(last_keys, "source_key", "left"))


def _with_copy_counts(keyed_docs: DataFrame, plan: DataFrame) -> DataFrame:
    # The plan is materialized, so Spark broadcasts it if small and otherwise splits skewed sources.
    extra_copy = F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)
    return keyed_docs.join(plan, "source_key").withColumn(
        "copies", F.col("epochs") + extra_copy
    )


def compute_copy_counts(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many times each row is sampled, given a table of ``source`` and ``weight``.

    Returns ``doc_id``, ``source``, ``size`` in words, ``quality``, ``source_size``, the source's
    ``target``, ``copies`` and ``taken`` (words sampled). Each source is within half a document of
    its target. Sampling keys depend only on id, text and seed, so results are reproducible on any
    cluster.

    Null is treated as a regular source, and sources without a positive weight are not sampled.
    Null text has size 0. Rows with the same id (including null) and text share a sampling key and
    are included or excluded together. Empty input produces an empty result.
    """
    keyed_docs = keep(_with_sampling_keys(docs, config.seed))
    return _with_copy_counts(
        keyed_docs, _build_sampling_plan(keyed_docs, weights, config)
    ).select(
        "row_key.doc_id",
        "source_key.source",
        "size",
        "quality",
        "source_size",
        "target",
        "copies",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row, with all its columns, as many times as ``compute_copy_counts`` specifies."""
    plan = _build_sampling_plan(
        keep(_with_sampling_keys(docs, config.seed)), weights, config
    )
    with_counts = _with_copy_counts(
        _with_sampling_keys(docs, config.seed, document_struct(docs)), plan
    )
    return with_counts.select(
        F.inline(F.array_repeat("document", F.col("copies").cast("int")))
    )
