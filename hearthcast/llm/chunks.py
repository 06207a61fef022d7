"""Chunked corpus format in which each row holds the word hashes of a few thousand documents.

N-gram jobs make several passes over the words. A materialized chunk is tokenized and hashed only
once and takes about three bytes per word. Its id is stable across task retries, so other tasks can
use it to route results back to the chunk.
"""

import gc
from collections.abc import Iterator, Mapping
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.arrays import (
    compress,
    decompress,
    to_list_array,
    lengths_to_offsets,
)
from hearthcast.llm.corpus import ROW_KEY_TYPE, row_key, text_column
from hearthcast.llm.words import SLICE_BYTES, Words, iter_slices

# A chunk is flushed once it holds at least this many words.
CHUNK_WORDS = 1_500_000

_SCHEMA = (
    f"chunk long, n_words long, row_keys array<{ROW_KEY_TYPE}>,"
    " lengths binary, vocabulary binary, codes binary"
)


class Chunk:
    """A batch of whole documents. ``id`` plus a document's index is unique across the table."""

    def __init__(self, row: Mapping[str, pa.Scalar]):
        self.id = row["chunk"].as_py()
        self.row_keys = row["row_keys"].values
        self.lengths = decompress(row["lengths"].as_py(), np.int64)
        self.offsets = lengths_to_offsets(self.lengths)
        self.vocabulary = np.frombuffer(row["vocabulary"].as_py(), np.uint64)
        self._codes = row["codes"]

    @cached_property
    def codes(self) -> np.ndarray:
        return decompress(self._codes.as_py(), np.int32).astype(np.intp)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.vocabulary.take(self.codes)


class _ChunkPart(NamedTuple):
    first_row: int
    row_keys: pa.Array
    lengths: np.ndarray
    hashes: np.ndarray


def _build_chunk_batch(parts: list[_ChunkPart]) -> pa.RecordBatch:
    first_row_ids, row_keys, lengths, hashes = zip(*parts, strict=True)
    row_keys = pa.concat_arrays(row_keys)
    # Words repeat, so growing the hash table on demand uses far less memory than preallocating it.
    codes, vocabulary = pd.factorize(np.concatenate(hashes), size_hint=1)
    # Assign the smallest codes to the most frequent words so that their high bytes are zero.
    frequency_order = np.argsort(-np.bincount(codes), kind="stable")
    ranks = np.empty(len(vocabulary), np.int32)
    ranks[frequency_order] = np.arange(len(vocabulary))
    return pa.record_batch(
        {
            "chunk": [first_row_ids[0]],
            "n_words": [len(codes)],
            "row_keys": to_list_array(row_keys, np.array([0, len(row_keys)])),
            "lengths": [compress(np.concatenate(lengths))],
            "vocabulary": [vocabulary[frequency_order].tobytes()],
            "codes": [compress(ranks.take(codes))],
        }
    )


def build_word_chunks(
    docs: DataFrame, chunk_size: int = CHUNK_WORDS, end_hash: int | None = None
) -> DataFrame:
    """Hash ASCII-lowercased words into chunks, appending ``end_hash`` to each text if given."""

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[_ChunkPart] = []
        for batch in batches:
            for row_slice in iter_slices(batch["text"], min(SLICE_BYTES, chunk_size)):
                rows = batch[row_slice]
                words = Words(pc.ascii_lower(rows["text"]))
                hashes = words.hashes()
                lengths = np.diff(words.offsets)
                if end_hash is not None:
                    hashes = np.insert(hashes, words.offsets[1:], end_hash)
                    lengths = lengths + 1
                buffer.append(
                    _ChunkPart(rows["row"][0].as_py(), rows["row_key"], lengths, hashes)
                )
                if (
                    sum(len(part.hashes) + len(part.lengths) for part in buffer)
                    >= chunk_size
                ):
                    yield _build_chunk_batch(buffer)
                    buffer = []
        if buffer:
            yield _build_chunk_batch(buffer)

    row = F.monotonically_increasing_id().alias("row")
    return docs.select(row, row_key(docs), text_column(docs)).mapInArrow(
        build_chunks, _SCHEMA
    )


@cache
def _freeze_loaded_modules() -> None:
    """Exclude loaded libraries from the garbage collection that workers run after every task."""
    gc.freeze()


def read_chunks(rows: pa.RecordBatch | pa.Table) -> Iterator[Chunk]:
    _freeze_loaded_modules()
    for row_index in range(len(rows)):
        yield Chunk({name: rows[name][row_index] for name in rows.column_names})


def count_words(chunks: DataFrame) -> int:
    return chunks.agg(F.sum("n_words")).first()[0] or 0
