"""Vectorised word splitting and hashing. Words are delimited by ASCII whitespace."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthcast.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_binary_array,
    lengths_to_offsets,
    splitmix64_finalize,
)

# Texts are processed in slices of about this many bytes to bound each task's memory usage.
SLICE_BYTES = 1 << 20

# Words up to this length are hashed in vectorised 8-byte steps. Longer words are rare and are
# hashed individually.
_SHORT_WORD_BYTES = 32
_LEADING_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``. A larger text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = max(end_within_limit, start + 1)
        yield slice(start, end)
        start = end


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` slice by slice in an Arrow UDF. It must return one value per text."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    return F.arrow_udf(apply_in_slices, result_type)(text)


class Words:
    """The words in a batch of texts, as byte ranges of ``content`` grouped by ``offsets``."""

    def __init__(self, texts: pa.Array):
        self.content, self.text_offsets = flatten_binary_array(texts, np.uint8)
        is_word_byte = (self.content != 0x20) & (self.content - 0x09 > 4)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.content), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.view(np.uint64) * GOLDEN_GAMMA
        for byte_offset in range(0, _SHORT_WORD_BYTES, 8):
            active_idx = (
                np.flatnonzero(lengths > byte_offset) if byte_offset else slice(None)
            )
            byte_masks = _LEADING_BYTE_MASKS.take(
                lengths[active_idx] - byte_offset, mode="clip"
            )
            blocks = uint64_view[self.starts[active_idx] + byte_offset] & byte_masks
            hashes[active_idx] = splitmix64_finalize(hashes[active_idx] ^ blocks)
        for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(padded[self.starts[i] : self.ends[i]])
        return hashes

    def count_bytes(self, class_table: np.ndarray) -> np.ndarray:
        """Count each text's bytes by class. ``class_table`` maps all 256 byte values to classes."""
        class_ids = np.frombuffer(
            self.content.tobytes().translate(class_table.tobytes()), np.uint8
        )
        non_empty = np.flatnonzero(np.diff(self.text_offsets))
        starts = self.text_offsets[non_empty]
        counts = np.zeros((len(self.text_offsets) - 1, class_table.max() + 1), np.int64)
        for class_id in range(counts.shape[1]):
            counts[non_empty, class_id] = np.add.reduceat(
                class_ids == class_id, starts, dtype=np.int32
            )
        return counts


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a rolling hash of the ``width`` words ending at each word, wrapping at the start."""
    windows = hashes
    for _ in range(width - 1):
        prev_windows = windows
        windows = np.empty_like(hashes)
        np.multiply(prev_windows[-1:], GOLDEN_GAMMA, out=windows[:1])
        np.multiply(prev_windows[:-1], GOLDEN_GAMMA, out=windows[1:])
        windows += hashes
    return windows


def has_predecessors(offsets: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of the words preceded by at least ``count`` words in the same text."""
    mask = np.ones(offsets[-1], bool)
    for position in range(count):
        word_idx = offsets[:-1] + position
        mask[word_idx[word_idx < offsets[1:]]] = False
    return mask
