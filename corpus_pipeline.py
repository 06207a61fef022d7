"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing and packing.

Each stage takes ``(spark, docs, sf_dir)`` and uses only ``docs``. Every stage except the last
returns rows of ``docs`` with the schema unchanged. See each operator's docstring for how it
handles null, empty and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthcast.llm.corpus import read_documents
from hearthcast.llm.exact_dedup import drop_exact_duplicates
from hearthcast.llm.jaccard_join import drop_near_duplicates
from hearthcast.llm.jobs import PACKING_END_ID, PACKING_TOKENIZER, SOURCE_WEIGHTS
from hearthcast.llm.mixing import assign_round_robin_weights, mix_documents
from hearthcast.llm.packing import pack_documents
from hearthcast.llm.quality import drop_low_quality
from hearthcast.llm.storage import keep
from hearthcast.llm.tokens import resolve_tokenizer_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null or empty, fail a quality rule, or come from a blocked host."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster, and texts with no words."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. Each row appears at most twice and keeps its id."""
    return mix_documents(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed segment with its token ids and position. Duplicates are kept."""
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs
