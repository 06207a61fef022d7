"""Sharded counting of hashed n-grams, and lookups that map stored values back to their words.

One row per n-gram would be many times larger than the text. Instead, each chunk sorts its distinct
keys and sends one request row to each shard, which covers a key range. The shard responds with
just the values, in the same order. Even a very common n-gram is sent at most once per chunk, which
avoids skew.

A stored table has one row per shard, with its sorted keys and their eight-byte values.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.arrays import (
    to_binary_array,
    compress,
    decompress,
    flatten_binary_array,
    lengths_to_offsets,
    run_start_mask,
    sort_hashes,
    restore_order,
)
from hearthcast.llm.chunks import Chunk, read_chunks, count_words
from hearthcast.llm.storage import append
from hearthcast.operators.relational import union_all

# Bounds the memory of the task that handles a shard.
KEYS_PER_SHARD = 1_000_000
_MIN_SHARDS = 48

# Shards and chunks are processed in this many sequential jobs, to limit the shuffle data on disk
# at any one time.
SHARD_PASSES = 2
_CHUNK_PASSES = 4

# Last bin of a shard's frequency spectrum (counts of counts), which also covers all larger counts.
SPECTRUM_END = 7

TABLE_SCHEMA = "shard long, keys binary, values binary"

# Most response values fit in one byte. Larger values are stored separately at full width.
_VALUES_TYPE = "struct<small: binary, large: binary>"
_LARGE_VALUE_SENTINEL = 255

KeyExtractor = Callable[[Chunk], np.ndarray]


def choose_shard_count(chunks: DataFrame) -> int:
    return max(-(-count_words(chunks) // KEYS_PER_SHARD), _MIN_SHARDS)


def _shard_start_prefix(shard: int | np.ndarray, n_shards: int) -> int | np.ndarray:
    """Return the high 32 bits of a shard's lower bound. Shards split the prefix range evenly."""
    return -(-(shard << 32) // n_shards)


def _run_offsets(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(run_start_mask(keys), True))


def partition_by_shard(
    keys: np.ndarray, n_shards: int, **values: np.ndarray
) -> pa.Table:
    """Range-partition sorted keys and their values into one row per ``shard``."""
    starts = keys.searchsorted(
        _shard_start_prefix(np.arange(n_shards), n_shards).view(np.uint64) << 32
    )
    shards = np.flatnonzero(np.diff(starts, append=len(keys)))
    offsets = np.append(starts[shards], len(keys))
    arrays = {
        name: to_binary_array(array, offsets)
        for name, array in {"keys": keys, **values}.items()
    }
    return pa.table({"shard": shards, **arrays})


def with_constant_column(table: pa.Table, name: str, value: int) -> pa.Table:
    return table.append_column(name, pa.array(np.full(len(table), value)))


def encode_shard_row(shard: int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
    deltas = np.diff(keys, prepend=np.uint64(0))
    return pa.table(
        {"shard": [shard], "keys": [compress(deltas)], "values": [compress(values)]}
    )


def _look_up_values(row: dict, query_keys: np.ndarray) -> np.ndarray:
    keys = np.cumsum(decompress(row["keys"], np.uint64))
    values = decompress(row["values"], np.uint64)
    runs = _run_offsets(query_keys)
    # Both sides are sorted and distinct, so this is a merge join. Missing keys get index -1.
    distinct_keys = pd.Index(query_keys.take(runs[:-1]))
    _, _, indices = distinct_keys.join(pd.Index(keys), how="left", return_indexers=True)
    results = (
        values if indices is None else np.append(values, np.uint64(0)).take(indices)
    )
    return np.repeat(results, np.diff(runs))


def _encode_responses(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    small = np.minimum(values.view(np.uint64), _LARGE_VALUE_SENTINEL).astype(np.uint8)
    large_idx = np.flatnonzero(small == _LARGE_VALUE_SENTINEL)
    fields = to_binary_array(small, offsets), to_binary_array(
        values[large_idx], np.searchsorted(large_idx, offsets)
    )
    return pa.StructArray.from_arrays(fields, ["small", "large"])


def decode_responses(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """Decode one column of a chunk's responses into a flat array of values."""
    small, large = column.flatten()
    small = flatten_binary_array(small, np.uint8)[0]
    values = small.astype(np.uint64)
    values[np.flatnonzero(small == _LARGE_VALUE_SENTINEL)] = flatten_binary_array(
        large, np.uint64
    )[0]
    return values.view(dtype)


def _split_into_passes(end: int, n_passes: int) -> list[range]:
    return [
        range(end * n // n_passes, end * (n + 1) // n_passes) for n in range(n_passes)
    ]


def _build_requests(
    chunks: DataFrame,
    keys_of: KeyExtractor,
    n_shards: int,
    shard_range: range,
    counted: bool = False,
) -> DataFrame:
    """Return each chunk's distinct keys in ``shard_range``, with ``occurrences`` if ``counted``."""
    start, end = (
        _shard_start_prefix(shard, n_shards) << 32
        for shard in (shard_range.start, shard_range.stop)
    )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in read_chunks(batch):
                keys = keys_of(chunk)
                keys = keys.compress((keys >= start) & (keys < end))
                keys.sort()
                runs = _run_offsets(keys)
                counts = (
                    {"occurrences": np.diff(runs).astype(np.uint32)} if counted else {}
                )
                requests = partition_by_shard(keys.take(runs[:-1]), n_shards, **counts)
                yield from with_constant_column(
                    requests, "chunk", chunk.id
                ).to_batches()

    payload_schema = "keys binary, occurrences binary" if counted else "keys binary"
    return chunks.mapInArrow(emit_requests, f"shard long, {payload_schema}, chunk long")


def _count_shard(requests: pa.Table, min_count: int) -> pa.Table:
    requests = requests.sort_by("chunk")
    query_keys, offsets = flatten_binary_array(requests["keys"], np.uint64)
    sorted_keys, sort_idx = sort_hashes(query_keys)
    runs = _run_offsets(sorted_keys)
    occurrences = flatten_binary_array(requests["occurrences"], np.uint32)[0].take(
        sort_idx
    )
    totals = np.diff(lengths_to_offsets(occurrences.astype(np.int64)).take(runs))
    spectrum = np.bincount(np.minimum(totals, SPECTRUM_END), minlength=SPECTRUM_END + 1)

    is_frequent = totals >= min_count
    starts = runs[:-1].compress(is_frequent)
    counts = restore_order(np.repeat(totals * is_frequent, np.diff(runs)), sort_idx)
    is_first = np.zeros(len(query_keys), bool)
    is_first[sort_idx.take(starts)] = True
    responses = {
        "shard": requests["shard"],
        "chunk": requests["chunk"],
        "counts": _encode_responses(counts, offsets),
        "is_first": to_binary_array(is_first, offsets),
    }
    shard_row = encode_shard_row(
        requests["shard"][0].as_py(), sorted_keys[starts], totals.compress(is_frequent)
    )
    shard_row = shard_row.append_column("spectrum", pa.array([spectrum]))
    return pa.concat_tables([shard_row, pa.table(responses)], promote_options="default")


def count_keys(
    chunks: DataFrame,
    keys_of: KeyExtractor,
    n_shards: int,
    min_count: int,
    path: str,
    n_passes: int = SHARD_PASSES,
) -> tuple[DataFrame, DataFrame]:
    """Return a table of keys that occur at least ``min_count`` times, and the per-chunk responses.

    The table also has the frequency ``spectrum`` of all keys. A response has the ``counts`` of the
    chunk's keys, with 0 for those below ``min_count``. Each key in the table is flagged
    ``is_first`` in exactly one response.
    """
    response_schema = f"chunk long, counts {_VALUES_TYPE}, is_first binary"
    schema = f"{TABLE_SCHEMA}, spectrum array<long>, {response_schema}"
    for shard_range in _split_into_passes(n_shards, n_passes):
        shards = _build_requests(
            chunks, keys_of, n_shards, shard_range, counted=True
        ).groupBy("shard")
        counted = shards.applyInArrow(
            lambda requests: _count_shard(requests, min_count), schema
        )
        results = append(counted, path)
    return (
        results.where("chunk IS NULL").select("shard", "keys", "values", "spectrum"),
        results.where("chunk IS NOT NULL").select(
            "shard", "chunk", "counts", "is_first"
        ),
    )


def look_up_keys(
    chunks: DataFrame,
    keys_of: KeyExtractor,
    n_shards: int,
    tables: Mapping[str, DataFrame],
    path: str,
    n_passes: int = SHARD_PASSES,
) -> DataFrame:
    """Look up each chunk's keys, returning one value column per table with 0 for missing keys.

    If the chunks contain more words than the tables were sharded for, each shard is replicated and
    its requests are salted across the replicas.
    """
    names = list(tables)
    schema = ", ".join(
        ["shard long, chunk long", *(f"{name} {_VALUES_TYPE}" for name in names)]
    )

    def build_responses(requests: pa.Table, shard_rows: pa.Table) -> pa.Table:
        query_keys, offsets = flatten_binary_array(requests["keys"], np.uint64)
        sorted_keys, sort_idx = sort_hashes(query_keys)
        values = {name: np.zeros_like(query_keys) for name in names}
        for row in shard_rows.to_pylist():
            values[row["name"]] = restore_order(
                _look_up_values(row, sorted_keys), sort_idx
            )
        columns = {
            name: _encode_responses(array, offsets) for name, array in values.items()
        }
        return pa.table(
            {"shard": requests["shard"], "chunk": requests["chunk"], **columns}
        )

    n_replicas = max(round(choose_shard_count(chunks) / n_shards), 1)
    replica_ids = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias("copy")
    salt = F.pmod(F.hash("chunk"), F.lit(n_replicas)).alias("copy")
    replicated_shards = union_all(
        table.select("shard", "keys", "values", F.lit(name).alias("name"), replica_ids)
        for name, table in tables.items()
    )
    for shard_range in _split_into_passes(n_shards, n_passes):
        requests = _build_requests(chunks, keys_of, n_shards, shard_range)
        salted = requests.select("shard", "chunk", "keys", salt)
        shards = replicated_shards.where(
            F.col("shard").between(shard_range.start, shard_range.stop - 1)
        )
        cogrouped = salted.groupBy("shard", "copy").cogroup(
            shards.groupBy("shard", "copy")
        )
        responses = append(cogrouped.applyInArrow(build_responses, schema), path)
    return responses


def map_responses(
    chunks: DataFrame,
    responses: DataFrame,
    func: Callable[[Chunk, pa.Table], pa.Table],
    schema: str,
    path: str,
) -> DataFrame:
    """Apply ``func`` to each chunk and its responses, and write the results to ``path``.

    Responses are passed in shard order, so their values align with the chunk's sorted distinct keys.
    """

    def process_chunk(chunk_rows: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        [chunk] = read_chunks(chunk_rows)
        return func(chunk, chunk_responses.sort_by("shard"))

    # Chunks are stored in id order, so filtering on an id range reads only the matching files.
    max_chunk_id = chunks.agg(F.max("chunk")).first()[0] or 0
    for chunk_range in filter(
        None, _split_into_passes(max_chunk_id + 1, _CHUNK_PASSES)
    ):
        in_range = F.col("chunk").between(chunk_range.start, chunk_range.stop - 1)
        cogrouped = (
            chunks.where(in_range)
            .groupBy("chunk")
            .cogroup(responses.where(in_range).groupBy("chunk"))
        )
        results = append(cogrouped.applyInArrow(process_chunk, schema), path)
    return results
