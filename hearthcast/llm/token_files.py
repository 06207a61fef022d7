"""Stores the token ids of a corpus in compressed binary files, sorted by document id.

A file is a sequence of blocks, each containing whole documents. Each block resets the compression
model and has its own checksums, so it can be decoded independently. All integers are little-endian:

    header  "HCT1", then uint32 values: the CRC-32 of the rest of the block, the CRC-32 of the
            decoded token ids, and the lengths of the six sections
    body    document ids (int64), their null flags (one byte each), the token count of each
            document (uint32), and the three fields of ``range_coder.EncodedIds``

The ``manifest`` Parquet table lists the files in order, with their token offsets and counts.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.llm.arrays import to_binary_array, lengths_to_offsets
from hearthcast.llm.corpus import doc_id_column, text_column
from hearthcast.llm.prefix_sums import with_prefix_sum
from hearthcast.llm.range_coder import EncodedIds, decode_ids, encode_ids
from hearthcast.llm.storage import keep, create_output_dir
from hearthcast.llm.task_files import (
    new_file,
    open_file,
    read_manifest,
    repartition_files,
    write_manifest,
)
from hearthcast.llm.tokens import ENCODE_SLICE_BYTES, Encoder, broadcast_encoder
from hearthcast.llm.words import iter_slices
from hearthcast.sources import files

# A block is flushed once it holds at least this many token ids.
IDS_PER_BLOCK = 2_000_000

_MAGIC = b"HCT1"
_HEADER = "<4sI7I"
_HEADER_BYTES = struct.calcsize(_HEADER)
_UNCHECKED_BYTES = struct.calcsize("<4sI")


class CorruptFileError(ValueError):
    """Raised when a token file is corrupt or truncated."""


class Block(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def encode_block(block: Block) -> bytes:
    sections = [
        block.doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
        block.doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes(),
        block.lengths.astype("<u4").tobytes(),
        *encode_ids(block.ids),
    ]
    payload = b"".join(
        [struct.pack("<7I", zlib.crc32(block.ids), *map(len, sections)), *sections]
    )
    return struct.pack("<4sI", _MAGIC, zlib.crc32(payload)) + payload


def read_blocks(stream: BinaryIO) -> Iterator[Block]:
    """Decode a file block by block, verifying checksums of the stored bytes and decoded ids."""
    while header := stream.read(_HEADER_BYTES):
        if len(header) < _HEADER_BYTES or not header.startswith(_MAGIC):
            raise CorruptFileError("a block has no valid header")
        _, block_crc, ids_crc, *sizes = struct.unpack(_HEADER, header)
        sections = [stream.read(size) for size in sizes]
        if zlib.crc32(b"".join([header[_UNCHECKED_BYTES:], *sections])) != block_crc:
            raise CorruptFileError("the bytes of a block fail their checksum")
        doc_ids = pa.array(
            np.frombuffer(sections[0], "<i8"), mask=np.frombuffer(sections[1], bool)
        )
        lengths = np.frombuffer(sections[2], "<u4").astype(np.int64)
        ids = decode_ids(EncodedIds(*sections[3:]), int(lengths.sum()))
        if zlib.crc32(ids) != ids_crc:
            raise CorruptFileError("the ids of a block fail their checksum")
        yield Block(doc_ids, lengths, ids)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, block_ids: int
) -> Iterator[Block]:
    buffer: list[Block] = []

    def flush_buffer() -> Block:
        doc_ids, lengths, ids = zip(*buffer, strict=True)
        buffer.clear()
        return Block(
            pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)
        )

    for batch in batches:
        for row_slice in iter_slices(batch["text"], min(ENCODE_SLICE_BYTES, block_ids)):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            buffer.append(Block(batch["doc_id"][row_slice], np.diff(offsets), ids))
            if sum(len(block.ids) for block in buffer) >= block_ids:
                yield flush_buffer()
    if buffer:
        yield flush_buffer()


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = IDS_PER_BLOCK,
) -> DataFrame:
    """Write each document's token ids plus ``end_id`` to a new directory and return the manifest.

    Documents are range-partitioned by id, with one file per partition. Null or empty text encodes
    to just ``end_id``. Null ids sort first, and rows with the same id are ordered by text. Empty
    input produces an empty manifest and no token files.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path, end_id)
    folder = create_output_dir(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        part_id = TaskContext.get().partitionId()
        entry = {
            "part": part_id,
            "file": f"part-{part_id:06}.tokens",
            "n_docs": 0,
            "n_ids": 0,
        }
        with new_file(folder, entry["file"]) as stream:
            for block in _iter_blocks(
                chain([first_batch], batches), get_encoder(), block_ids
            ):
                stream.write(encode_block(block))
                entry["n_docs"] += len(block.lengths)
                entry["n_ids"] += len(block.ids)
        yield pa.RecordBatch.from_pylist([entry])

    sorted_docs = (
        docs.select(doc_id_column(docs), text_column(docs))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    entries = keep(
        sorted_docs.mapInArrow(
            write_partition, "part long, file string, n_docs long, n_ids long"
        )
    )
    manifest = with_prefix_sum(
        entries, [], F.shiftright("part", 10), ["part"], F.col("n_ids")
    )
    return write_manifest(manifest.withColumnRenamed("before", "start"), folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    Token ids are packed as little-endian uint32. A corrupt or truncated file fails the read.
    """
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            with open_file(f"{folder}/{entry['file']}") as stream:
                for block in read_blocks(stream):
                    offsets = lengths_to_offsets(block.lengths)
                    yield pa.record_batch(
                        {
                            "doc_id": block.doc_ids,
                            "start": start + offsets[:-1],
                            "n_tokens": block.lengths,
                            "ids": to_binary_array(block.ids, offsets),
                        }
                    )
                    start += len(block.ids)
            if start != entry["start"] + entry["n_ids"]:
                raise CorruptFileError(
                    f"{entry['file']} lacks ids that the manifest lists"
                )

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return repartition_files(read_manifest(spark, folder)).mapInArrow(
        read_partition, schema
    )
