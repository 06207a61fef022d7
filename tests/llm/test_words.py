import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from hearthcast.llm.arrays import compress, decompress, dense_ranks, sort_hashes
from hearthcast.llm.words import Words, iter_slices
from tests.llm.corpora import split_words

TEXT_FRAGMENTS = [*"ab \t\n\v\f\r\x00\x08\x0e\x1c é😀", "a" * 7, "a" * 31]
TEXTS = st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1)


@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = Words(pa.array(["cut off", *texts])[1:])
    expected = [split_words(text) for text in texts]
    assert np.diff(actual.offsets).tolist() == list(map(len, expected))
    words = sum(expected, [])
    hashes = actual.hashes().tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_slices_do_not_split_texts():
    slices = iter_slices(pa.array(["aa", "bb", "c" * 9, "", "d"]), max_bytes=4)
    assert list(slices) == [slice(0, 2), slice(2, 3), slice(3, 5)]


@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_sorts_hashes_that_differ_only_in_low_bits(values):
    hashes = np.array(values, np.uint64)
    assert sort_hashes(hashes)[1].tolist() == np.argsort(hashes, kind="stable").tolist()
    assert (
        dense_ranks(hashes).tolist()
        == np.unique(hashes, return_inverse=True)[1].tolist()
    )
    assert decompress(compress(hashes), np.uint64).tolist() == values
