"""Builds each document's set of word shingles, ordered by corpus-wide frequency."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from hearthcast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
    sort_hashes,
)
from hearthcast.llm.chunks import CHUNK_WORDS, Chunk, build_word_chunks
from hearthcast.llm.corpus import ROW_KEY_TYPE
from hearthcast.llm.ngram_shards import (
    count_keys,
    map_responses,
    decode_responses,
    choose_shard_count,
)
from hearthcast.llm.storage import scratch_space
from hearthcast.llm.words import has_predecessors, window_hashes

SIGNATURE_WORDS = 8

_SCHEMA = (
    f"row long, row_key {ROW_KEY_TYPE}, size long,"
    " shared array<long>, signature array<long>, set_key binary, group_key binary"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two sets of ``width``-word shingles match if their Jaccard index is at least ``percent``%.

    The methods accept scalars, arrays or columns, and use only integer arithmetic.
    """

    width: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent between 1 and 100")

    def links(self, overlap, size, other_size):
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def may_link(self, overlap, size):
        """Check for a match in the best case, where the other set contains only the overlap."""
        return 100 * overlap >= self.percent * size


def _hash_shingles(chunk: Chunk, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes and a mask of the words that end a shingle.

    A text with fewer than ``width`` words counts as a single shingle.
    """
    keys = window_hashes(chunk.hashes, width)
    is_shingle_end = has_predecessors(chunk.offsets, width - 1)
    for length in range(1, width):
        starts = chunk.offsets[:-1][chunk.lengths == length]
        word_hashes = chunk.hashes[np.add.outer(starts, np.arange(length)).ravel()]
        keys[starts + length - 1] = window_hashes(word_hashes, length)[
            length - 1 :: length
        ]
        is_shingle_end[starts + length - 1] = True
    return keys[is_shingle_end], is_shingle_end


def _compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute an XOR bitmap signature for each shingle set.

    Each shingle flips one bit, so the Hamming distance between two signatures is a lower bound on
    the size of the sets' symmetric difference.
    """
    n_words = SIGNATURE_WORDS * (np.diff(offsets) > 0)
    starts = lengths_to_offsets(n_words)
    word_idx, bit_idx = np.divmod(
        (shingles % (64 * SIGNATURE_WORDS)).view(np.int64), 64
    )
    signatures = np.zeros(starts[-1], np.int64)
    np.bitwise_xor.at(
        signatures, starts[offsets_to_row_indices(offsets)] + word_idx, 1 << bit_idx
    )
    return to_list_array(signatures, starts)


def _build_chunk_sets(
    chunk: Chunk, replies: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    n_texts = len(chunk.lengths)
    keys, is_shingle_end = _hash_shingles(chunk, similarity.width)
    keys, order = sort_hashes(keys)
    text_idx = offsets_to_row_indices(chunk.offsets).astype(np.int32)[is_shingle_end][
        order
    ]
    is_new_key = run_start_mask(keys)
    counts = decode_responses(replies["counts"], np.int64)[np.cumsum(is_new_key) - 1]

    is_first_in_text = is_new_key | run_start_mask(text_idx)
    is_shared = is_first_in_text & (counts > 0)
    sizes = np.bincount(text_idx[is_first_in_text], minlength=n_texts)
    n_shared = np.bincount(text_idx[is_shared], minlength=n_texts)
    is_candidate = (sizes > 0) & similarity.may_link(n_shared, sizes)
    selected = np.flatnonzero(is_shared & is_candidate[text_idx])
    shared = keys[selected[np.lexsort((counts[selected], text_idx[selected]))]]
    offsets = lengths_to_offsets(n_shared * is_candidate)

    set_keys = [None] * n_texts
    group_keys = [None] * n_texts
    for i in np.flatnonzero(is_candidate).tolist():
        shingles = shared[offsets[i] : offsets[i + 1]]
        size = int(sizes[i])
        # A set with a corpus-unique shingle cannot equal any other, so give it a unique seed.
        set_keys[i] = xxh3_128_digest(
            shingles, seed=0 if len(shingles) == size else 1 + chunk.id + i
        )
        prefix = shingles[similarity.may_link(np.arange(len(shingles), 0, -1), size)]
        group_keys[i] = xxh3_128_digest(prefix, seed=size)
    return pa.table(
        {
            "row": chunk.id + np.arange(n_texts),
            "row_key": chunk.row_keys,
            "size": sizes,
            "shared": to_list_array(shared.view(np.int64), offsets),
            "signature": _compute_signatures(shared, offsets),
            "set_key": pa.array(set_keys, pa.binary()),
            "group_key": pa.array(group_keys, pa.binary()),
        }
    )


def build_shingle_sets(
    docs: DataFrame,
    similarity: SimilarityConfig,
    path: str,
    chunk_size: int = CHUNK_WORDS,
) -> DataFrame:
    """Write each document's unique ``row`` id, ``row_key`` and shingle set ``size`` to ``path``.

    Shingles that occur once in the corpus cannot be in any intersection, so they are only counted.
    The rest are listed in ``shared``, rarest first, and summarised in a bitmap ``signature``.
    Identical sets have the same ``set_key``; sets with equal size and prefix have the same
    ``group_key``. The prefix ends where too few shingles remain to reach the similarity threshold.
    Sets with too few shared shingles to match at all get empty lists and null keys.
    """
    with scratch_space(docs.sparkSession) as scratch:
        chunks = scratch.store(build_word_chunks(docs, chunk_size))
        _, responses = count_keys(
            chunks,
            keys_of=lambda chunk: _hash_shingles(chunk, similarity.width)[0],
            n_shards=choose_shard_count(chunks),
            min_count=2,
            path=scratch.new_path(),
        )
        build_sets = partial(_build_chunk_sets, similarity=similarity)
        return map_responses(
            chunks, responses.drop("is_first"), build_sets, _SCHEMA, path
        )
