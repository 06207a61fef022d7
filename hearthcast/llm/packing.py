"""Pack documents into sequences using shortest-pack-first histogram packing.

Documents are split into chunks no longer than a sequence. Planning then needs only the histogram
of chunk lengths, which has at most one entry per length regardless of corpus size. The plan is a
set of patterns such as "3,000 sequences of 700 + 200 + 124", and each chunk is assigned a slot by
its rank among chunks of the same length (Krell et al., "Efficient sequence packing", 2021).
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from hearthcast.llm.corpus import doc_id_column, text_column
from hearthcast.llm.prefix_sums import with_prefix_sum
from hearthcast.llm.storage import keep
from hearthcast.llm.tokens import ENCODE_SLICE_BYTES, broadcast_encoder
from hearthcast.llm.words import iter_slices
from hearthcast.sources.tables import create_small_dataframe

SEQUENCE_LENGTH = 1024

# Chunks of the same length are ranked in buckets. This is the target total bucket count; more
# buckets are used if they would otherwise exceed _MAX_BUCKET_PIECES.
_BUCKETS = 1024
_MAX_BUCKET_PIECES = 50_000

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_SCHEMA = (
    "length long, first_rank long, end_rank long,"
    " per_sequence long, first_sequence long, first_offset long"
)


class PackingPattern(NamedTuple):
    """A layout of chunk ``lengths`` totalling ``used`` tokens, shared by ``count`` sequences."""

    used: int
    lengths: tuple[int, ...]
    count: int


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign chunk lengths in descending order to the shortest packs with enough free capacity.

    Each length adds at most two patterns, so the result has at most ``2 * capacity`` patterns.
    """
    if max(histogram, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(histogram)} ids fits no sequence of {capacity}"
        )
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].used + length <= capacity:
                shortest = heapq.heappop(patterns)
                repeats, count = 1, min(shortest.count, remaining)
                if shortest.count > count:
                    heapq.heappush(
                        patterns, shortest._replace(count=shortest.count - count)
                    )
            else:
                shortest = PackingPattern(0, (), 0)
                repeats = min(capacity // length, remaining)
                count = remaining // repeats
            lengths = shortest.lengths + (length,) * repeats
            heapq.heappush(
                patterns,
                PackingPattern(shortest.used + length * repeats, lengths, count),
            )
            remaining -= count * repeats
    return sorted(patterns, reverse=True)


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the chunk rank range and target position for each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, run in groupby(pattern.lengths):
            repeats = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += repeats * pattern.count
            yield length, first_rank, next_rank[length], repeats, first_sequence, offset
            offset += repeats * length
        first_sequence += pattern.count


def split_documents(
    docs_df: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into chunks of at most ``capacity`` tokens.

    Each chunk has its ``doc_id``, its ``start`` and ``length`` within the document, the document's
    token count (``doc_tokens``), and its ``ids`` as little-endian unsigned 32-bit integers.
    """
    get_encoder = broadcast_encoder(docs_df.sparkSession, tokenizer, end_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], ENCODE_SLICE_BYTES):
                ids, offsets = get_encoder().encode(batch["text"][row_slice])
                doc_lengths = np.diff(offsets)
                chunk_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
                doc_indices = offsets_to_row_indices(chunk_offsets)
                start = (
                    np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
                ) * capacity
                length = np.minimum(doc_lengths[doc_indices] - start, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "start": start,
                        "length": length,
                        "doc_tokens": doc_lengths[doc_indices],
                        "ids": to_binary_array(ids, lengths_to_offsets(length)),
                    }
                )

    return docs_df.select(doc_id_column(docs_df), text_column(docs_df)).mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )


def assign_to_sequences(
    chunks_df: DataFrame, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Other columns are
    preserved.
    """
    spark = chunks_df.sparkSession
    chunks_df = keep(chunks_df)
    histogram = dict(chunks_df.groupBy("length").count().collect())
    # Bounded in size: at most 2 * capacity patterns, each with at most √(2 × capacity) distinct lengths.
    slots_df = create_small_dataframe(
        spark, _iter_slots(plan_patterns(histogram, capacity)), _SLOT_SCHEMA
    )

    bucket_size = min(1 + sum(histogram.values()) // _BUCKETS, _MAX_BUCKET_PIECES)
    bucket_counts = [
        (length, -(-count // bucket_size)) for length, count in histogram.items()
    ]
    buckets_df = create_small_dataframe(
        spark, bucket_counts, "length long, n_buckets long"
    )
    ranked_df = with_prefix_sum(
        chunks_df.join(F.broadcast(buckets_df), "length"),
        group=["length"],
        bucket=F.pmod(F.xxhash64("doc_id", "start"), "n_buckets"),
        order=["doc_id", "start"],
        value=F.lit(1),
    )
    assigned_df = ranked_df.join(F.broadcast(slots_df), "length").filter(
        "before >= first_rank AND before < end_rank"
    )
    return assigned_df.select(
        *chunks_df.columns,
        F.expr("first_sequence + (before - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (before - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def pack_documents(
    docs_df: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Chunk documents with ``split_documents`` and assign the chunks to sequences.

    A document that fits in one sequence is never split. Null or empty text encodes to just
    ``end_id``. Every row is packed, including rows with null or duplicate ids, so a document
    sampled twice by a data mix is packed twice. Empty input returns an empty result.
    """
    return assign_to_sequences(
        split_documents(docs_df, tokenizer, end_id, capacity), capacity
    )


def assemble_sequences(
    assigned_df: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with its ``doc_ids``, chunk ``lengths`` and token ``ids``.

    Sequences are padded to ``capacity`` unless their length is a power of two, which already
    batches efficiently.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = assigned_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("used")
    )
    pad_length = F.when(F.bit_count("used") == 1, 0).otherwise(capacity - F.col("used"))
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    return sequences_df.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.concat(ids, padding).alias("ids"),
    )
