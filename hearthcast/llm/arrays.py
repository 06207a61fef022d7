"""NumPy and Arrow array helpers that run on executors.

Variable-length rows are stored as one flat array with ``offsets``: row i is
``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa
import zstandard

# An odd constant with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort the hashes and return them with their original indices.

    A direct sort is three times as fast as an argsort, so the indices are packed into the low
    bits. The few hashes that collide on the remaining high bits are re-sorted afterwards.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.min_scalar_type(index_mask))
    packed.sort()
    order = np.bitwise_and(packed, index_mask, out=packed).view(np.int64)
    sorted_hashes = hashes.take(order)
    collisions = np.unique(
        sorted_hashes[1:][sorted_hashes[1:] < sorted_hashes[:-1]] & ~index_mask
    )
    # Both binary searches depend only on the high bits, which are already sorted.
    starts = sorted_hashes.searchsorted(collisions)
    lengths = sorted_hashes.searchsorted(collisions | index_mask, "right") - starts
    indices = np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )
    sorted_indices = indices[np.argsort(sorted_hashes[indices], kind="stable")]
    sorted_hashes[indices], order[indices] = (
        sorted_hashes[sorted_indices],
        order[sorted_indices],
    )
    return sorted_hashes, order


def restore_order(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Scatter 8-byte values from sorted hash order back to the original order.

    Values below 256 are scattered as single bytes for better CPU cache utilization.
    """
    bits = values.view(np.uint64)
    low_bytes = np.empty(len(order), np.uint8)
    low_bytes[order] = bits.astype(np.uint8)
    restored = low_bytes.astype(np.uint64)
    large_indices = np.flatnonzero(bits > 0xFF)
    restored[order.take(large_indices)] = bits.take(large_indices)
    return restored.view(values.dtype)


def dense_ranks(hashes: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each hash."""
    sorted_hashes, order = sort_hashes(hashes)
    ranks = np.empty(len(hashes), np.int32)
    ranks[order] = np.cumsum(run_start_mask(sorted_hashes), dtype=np.int32) - 1
    return ranks


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode numeric rows as binary, which Spark transfers far more cheaply than arrays."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def flatten_binary_array(
    rows: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string array, which must have no nulls."""
    rows = rows.cast(pa.large_binary())
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    if not len(rows):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = rows.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(rows) + 1, rows.offset * 8)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress numbers, so that unused high bytes take almost no space."""
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(np.ascontiguousarray(byte_planes).ravel(), 1)


def decompress(data: bytes, dtype) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return (
        np.stack(np.split(byte_planes, np.dtype(dtype).itemsize), axis=1)
        .ravel()
        .view(dtype)
    )
