"""Removes boilerplate lines with a sharded minimal perfect hash over the distinct lines.

A line's key is its trimmed, ASCII-lowercased text, identified by a 128-bit hash. Each index shard
is one row: a perfect hash function and three arrays holding each key's fingerprint, document
frequency and largest document id, about 17 bytes per key. The index is probed with line hashes,
and only the hits are joined back to the documents.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.arrays import to_list_array, offsets_to_row_indices
from hearthcast.llm.corpus import row_key, text_column
from hearthcast.llm.perfect_hash import PerfectHash
from hearthcast.llm.storage import (
    ScratchDir,
    keep,
    scratch_space,
    get_shuffle_partitions,
)
from hearthcast.llm.words import map_texts

MIN_KEY_LENGTH = 40
MIN_DOCUMENTS = 5

# Bounds the memory of a task that builds or probes one shard.
LINES_PER_SHARD = 500_000

_LINES_TYPE = "array<struct<line_no: int, high: long, low: long>>"
_SHARD_SCHEMA = (
    "shard long, level_sizes array<long>, bits binary,"
    " fingerprints binary, counts binary, keepers binary"
)


class LineIndex(NamedTuple):
    shards: DataFrame
    n_shards: int


def _hash_lines(texts: pa.Array, min_length: int) -> pa.Array:
    """Return each text's line numbers and key hashes, skipping keys shorter than ``min_length``."""
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    key_bytes = keys.take(eligible_idx).cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, key_bytes)), "<i8")

    line_offsets = lines.offsets.to_numpy()
    offsets = np.searchsorted(eligible_idx, line_offsets)
    line_no = (eligible_idx - line_offsets[offsets_to_row_indices(offsets)]).astype(
        np.int32
    )
    fields = {"line_no": line_no, "high": hashes[0::2], "low": hashes[1::2]}
    return to_list_array(
        pa.StructArray.from_arrays(fields.values(), fields.keys()), offsets
    )


def hash_lines(docs: DataFrame, min_length: int = MIN_KEY_LENGTH) -> DataFrame:
    """Return a row per line, with its position and hash, for keys of ``min_length``+ code points."""
    lines = map_texts(
        text_column(docs), partial(_hash_lines, min_length=min_length), _LINES_TYPE
    )
    return docs.select(row_key(docs), F.inline(lines))


def _extract_hash_keys(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).view(
        np.uint64
    )


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return keys[:, 1].astype("<u4")


def _with_shard(lines: DataFrame, n_shards: int) -> DataFrame:
    return lines.withColumn("shard", F.pmod("high", F.lit(n_shards)))


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _extract_hash_keys(lines)
    hash_fn = PerfectHash.of(keys)
    slot_order = np.argsort(hash_fn.slots(keys))
    arrays = {
        "fingerprints": _fingerprints(keys),
        "counts": np.minimum(lines["n_docs"].to_numpy(), 2**32 - 1).astype("<u4"),
        "keepers": lines["keeper"].fill_null(0).to_numpy().astype("<i8"),
    }
    shard = {name: values[slot_order].tobytes() for name, values in arrays.items()}
    return pa.Table.from_pylist(
        [{"shard": lines["shard"][0].as_py()} | hash_fn._asdict() | shard]
    )


def build_index(
    lines: DataFrame, materialize: Callable[[DataFrame], DataFrame] = keep
) -> LineIndex:
    """Index the distinct keys from ``hash_lines``. Duplicates are combined before the shuffle."""
    n_shards = max(
        -(-lines.count() // LINES_PER_SHARD),
        2 * get_shuffle_partitions(lines.sparkSession),
    )
    keys = lines.groupBy("high", "low").agg(
        F.count_distinct("row_key.doc_id").alias("n_docs"),
        F.max("row_key.doc_id").alias("keeper"),
    )
    shards = (
        _with_shard(keys, n_shards)
        .groupBy("shard")
        .applyInArrow(_build_shard, _SHARD_SCHEMA)
    )
    return LineIndex(materialize(shards), n_shards)


def _probe_shard(lines: pa.Table, shards: pa.Table, min_documents: int) -> pa.Table:
    positions = lines.select(["row_key", "line_no"])
    if not len(lines) or not len(shards):
        return positions.slice(0, 0)
    [shard] = shards.to_pylist()
    keys = _extract_hash_keys(lines)
    slots = PerfectHash(shard["level_sizes"], shard["bits"]).slots(keys)
    is_match = np.frombuffer(shard["fingerprints"], "<u4")[slots] == _fingerprints(keys)
    is_frequent = np.frombuffer(shard["counts"], "<u4")[slots] >= min_documents
    keeper_ids = np.frombuffer(shard["keepers"], "<i8")[slots]
    is_keeper = pc.equal(
        pc.struct_field(lines["row_key"], "doc_id"), keeper_ids
    ).fill_null(False)
    return positions.filter(
        (slots >= 0) & is_match & is_frequent & ~is_keeper.to_numpy()
    )


def probe_index(
    lines: DataFrame,
    index: LineIndex,
    scratch: ScratchDir,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return the ``row_key`` and ``line_no`` of lines to drop, which may be from another corpus.

    Very common lines skew the probes toward a few shards. Each hot shard is replicated in
    proportion to its load, and its probes are salted across the replicas.
    """
    lines = _with_shard(lines, index.n_shards)
    target_load = min(max(lines.count() / index.n_shards, 1), LINES_PER_SHARD)
    loads = lines.groupBy("shard").agg(
        F.floor(F.count("*") / target_load).alias("copies")
    )
    hot_shards = scratch.store(loads.filter("copies > 1"))

    n_replicas = F.coalesce("copies", F.lit(1))
    probes = lines.join(hot_shards, "shard", "left").select(
        *lines.columns,
        F.pmod(F.xxhash64("row_key", "line_no"), n_replicas).alias("copy"),
    )
    shards = index.shards.join(hot_shards, "shard", "left").select(
        *index.shards.columns,
        F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias("copy"),
    )
    return (
        probes.groupBy("shard", "copy")
        .cogroup(shards.groupBy("shard", "copy"))
        .applyInArrow(
            lambda probe_rows, shard_rows: _probe_shard(
                probe_rows, shard_rows, min_documents
            ),
            lines.select("row_key", "line_no").schema,
        )
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = MIN_KEY_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_lines``, ``n_dropped`` and ``text`` without boilerplate.

    A line is dropped if its key has at least ``min_length`` code points and occurs in at least
    ``min_documents`` documents. Among those documents, only the one with the largest id keeps it.

    Null or empty text counts as one empty line. Rows that share an id count as one document. Rows
    with a null id do not count toward the threshold and never keep a boilerplate line. Empty input
    produces an empty result.
    """
    with scratch_space(docs.sparkSession) as scratch:
        lines = scratch.store(hash_lines(docs, min_length))
        hits = probe_index(
            lines, build_index(lines, scratch.store), scratch, min_documents
        )
        dropped = keep(
            hits.groupBy("row_key").agg(F.collect_set("line_no").alias("dropped"))
        )

    # Never broadcast the hits: they grow with the corpus and expand to many times their disk size.
    joined = docs.select(row_key(docs), text_column(docs)).join(
        dropped.hint("merge"), "row_key", "left"
    )
    retained = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    cleaned_text = F.array_join(
        F.transform(retained, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return joined.withColumn("lines", F.split("text", "\n")).select(
        "row_key.doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce(cleaned_text, "text").alias("text"),
    )
