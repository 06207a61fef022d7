import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, pre_tokenizers

from hearthcast.llm.jobs import PACKING_TOKENIZER, STORAGE_TOKENIZER, coded_token_ids
from hearthcast.llm.range_coder import decode_ids, encode_ids
from hearthcast.llm.token_files import (
    Block,
    CorruptFileError,
    encode_block,
    read_blocks,
    read_token_files,
    write_token_files,
)
from hearthcast.llm.tokens import Encoder, broadcast_encoder, resolve_tokenizer_path
from tests.llm.corpora import create_documents_df, generate_text, read_stored_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\v.,!#'\"sdAΣßÉİÿ×9\0\x1c\x85\xa0́ 　à😀",
    "the",
    "<|endoftext|>",
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(library(name).to_str(), end_id=2)


def plain_ids(
    text: str | None, name: str = STORAGE_TOKENIZER, end_id: int = 2
) -> bytes:
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end_id], "<u4").tobytes()


def bits_per_id(ids: np.ndarray) -> float:
    encoded = encode_ids(ids.astype("<u4"))
    assert np.array_equal(decode_ids(encoded, len(ids)), ids)
    return 8 * sum(map(len, encoded)) / len(ids)


@pytest.mark.parametrize("name", [STORAGE_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_piecewise_encoding_matches_reference_tokenizer(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts))
    actual = [doc_tokens.tobytes() for doc_tokens in np.split(ids, offsets[1:-1])]
    assert actual == [plain_ids(text, name) for text in texts]


def test_rejects_tokenizer_that_cannot_encode_word_by_word(spark, tmp_path):
    tokenizer = Tokenizer.from_str(library(PACKING_TOKENIZER).to_str())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "changed.json"))
    with pytest.raises(ValueError, match="word by word"):
        broadcast_encoder(spark, str(tmp_path / "changed.json"), 0)


@pytest.mark.parametrize("n_ids", [1, 2, 511, 512, 513, 70_001])
@pytest.mark.parametrize("n_values", [1, 3, 200_000])
def test_range_coder_round_trips_ids(n_ids, n_values):
    assert bits_per_id(np.random.default_rng(n_ids).integers(n_values, size=n_ids)) > 0


def test_each_context_order_improves_compression():
    rng, n_ids = np.random.default_rng(0), 200_000
    uniform_ids = rng.integers(256, size=n_ids)
    assert 8 < bits_per_id(uniform_ids) < 8.3
    assert bits_per_id(uniform_ids * (rng.random(n_ids) < 0.1)) < 1.6
    # Order 1: every second ID is determined by the previous one; order-2 contexts rarely repeat.
    context_ids = rng.integers(4096, size=n_ids // 2)
    assert bits_per_id(np.column_stack([context_ids, context_ids + 4096]).ravel()) < 7.5
    # Order 2: each ID has many successors, so predicting the next requires the previous two.
    assert bits_per_id(np.resize(uniform_ids[:3001], n_ids)) < 1.5


def test_files_store_reference_token_ids_in_order(spark, corpus):
    rows = sorted(
        read_stored_rows(corpus),
        key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""),
    )
    encoded_docs = [plain_ids(text) for _, text, _ in rows]
    lengths = [len(token_bytes) // 4 for token_bytes in encoded_docs]
    doc_ids = (row[0] for row in rows)
    starts = accumulate(lengths, initial=0)
    expected = zip(
        doc_ids, starts, lengths, map(zlib.crc32, encoded_docs), strict=False
    )
    assert coded_token_ids(spark, corpus).orderBy("start").collect() == list(expected)


def test_multi_file_round_trip_and_missing_block_detection(spark, out_dir, as_if_large):
    texts = [generate_text(n, n) for n in range(90)]
    docs = create_documents_df(spark, list(enumerate(texts))[::-1])
    manifest = write_token_files(
        docs, out_dir, resolve_tokenizer_path(STORAGE_TOKENIZER), 2, block_ids=900
    )
    assert manifest.count() == 4
    actual = read_token_files(spark, out_dir).orderBy("start").collect()
    assert [row.ids for row in actual] == list(map(plain_ids, texts))

    last_file = max(Path(out_dir).glob("*.tokens"))
    first_block, *remaining_blocks = read_blocks(
        pa.BufferReader(last_file.read_bytes())
    )
    last_file.write_bytes(last_file.read_bytes()[len(encode_block(first_block)) :])
    assert (
        len(list(read_blocks(pa.BufferReader(last_file.read_bytes()))))
        == len(remaining_blocks)
        > 0
    )
    with pytest.raises(PythonException, match="lacks ids"):
        read_token_files(spark, out_dir).collect()


@pytest.mark.parametrize("place", [0, 4, 28, 32, 36, 60, -1])
def test_detects_corrupt_byte(place):
    block = Block(pa.array([7]), np.array([99]), np.arange(99, dtype="<u4"))
    encoded = bytearray(encode_block(block))
    encoded[place] ^= 1
    with pytest.raises(CorruptFileError):
        list(read_blocks(pa.BufferReader(encoded)))


def test_rejects_directory_without_manifest(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="manifest"):
        read_token_files(spark, str(tmp_path))
