import gc
from operator import attrgetter

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthcast.llm.arrays import sort_hashes, restore_order
from hearthcast.llm.chunks import build_word_chunks, read_chunks
from hearthcast.llm.ngram_shards import (
    _look_up_values,
    count_keys,
    look_up_keys,
    decode_responses,
    encode_shard_row,
    partition_by_shard,
)
from tests.llm.corpora import create_documents_df

KEYS = st.lists(st.integers(0, 3) | st.integers(254, 257) | st.integers(0, 2**64 - 1))


@settings(deadline=None)
@given(KEYS, st.integers(1, 60), st.booleans())
def test_shards_are_equal_width_ranges_of_high_bits(keys, n_shards, include_boundaries):
    if include_boundaries:
        boundaries = [(shard << 32) // n_shards << 32 for shard in range(n_shards)]
        keys = keys + [
            (boundary + offset) % 2**64
            for boundary in boundaries
            for offset in (-1, 0, 2**32 - 1, 2**32)
        ]
    expected = {}
    for key in sorted(keys):
        expected.setdefault((key >> 32) * n_shards >> 32, []).append(key)
    rows = partition_by_shard(np.array(sorted(keys), np.uint64), n_shards).to_pylist()
    assert {
        r["shard"]: np.frombuffer(r["keys"], np.uint64).tolist() for r in rows
    } == expected


@settings(deadline=None)
@given(KEYS, KEYS)
@example([], [1])
@example([1], [])
@example([1, 2], [2, 1])
def test_lookup_returns_stored_value_or_zero(stored_keys, query_keys):
    keys = np.unique(np.array(stored_keys, np.uint64))
    [row] = encode_shard_row(0, keys, keys ^ 1).to_pylist()
    sorted_keys, order = sort_hashes(np.array(query_keys, np.uint64))
    actual = restore_order(_look_up_values(row, sorted_keys), order)
    assert actual.tolist() == [
        key ^ 1 if key in stored_keys else 0 for key in query_keys
    ]


def test_vocabulary_lookup_does_not_decode_texts(spark, out_dir):
    chunks_df = build_word_chunks(create_documents_df(spark, [(1, "a b a c a b")]))
    table, _ = count_keys(chunks_df, attrgetter("hashes"), 3, 1, f"{out_dir}/counts", 1)
    # Use deliberately invalid bytes so that any attempt to decode them fails.
    undecodable_df = chunks_df.withColumn("codes", F.lit(b"sealed"))
    responses_df = look_up_keys(
        undecodable_df,
        attrgetter("vocabulary"),
        3,
        {"n": table},
        f"{out_dir}/replies",
        1,
    )
    assert sorted(decode_responses(responses_df.toArrow()["n"], np.int64)) == [1, 2, 3]


def test_read_chunks_excludes_worker_libraries_from_garbage_collection(spark):
    def probe_gc(batches):
        for batch in batches:
            for _ in read_chunks(batch):
                is_scanned_by_gc = any(obj is vars(np) for obj in gc.get_objects())
                yield pa.record_batch({"is_searched": [is_scanned_by_gc]})

    chunks_df = build_word_chunks(create_documents_df(spark, [(1, "a b")]))
    assert chunks_df.mapInArrow(probe_gc, "is_searched boolean").collect() == [(False,)]
