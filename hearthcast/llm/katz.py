"""An n-gram language model with Good-Turing discounts and Katz backoff.

    P(w | h) = discounted count(h w) / count(h)      if h w is in the model
             = backoff(h) * P(w | h without its first word)      otherwise

Each backoff weight is the probability mass left over after discounting its context, divided by the
mass that the lower-order context assigns to the same unseen words. Every distribution therefore
sums to one over the vocabulary plus a single out-of-vocabulary (OOV) class (Katz, 1987).

Tokens are the ASCII-lowercased words of a text plus an end token, which is also the context of the
first word. N-grams are keyed by 64-bit hashes. A model is saved as a folder with ``model.json``
and the tables ``counts`` and ``backoffs``, both partitioned by order and sharded by key.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.llm.arrays import (
    flatten_binary_array,
    run_start_mask,
    sort_hashes,
    restore_order,
)
from hearthcast.llm.chunks import CHUNK_WORDS, Chunk, build_word_chunks, count_words
from hearthcast.llm.ngram_shards import (
    SHARD_PASSES,
    SPECTRUM_END,
    TABLE_SCHEMA,
    count_keys,
    look_up_keys,
    map_responses,
    decode_responses,
    choose_shard_count,
    encode_shard_row,
    partition_by_shard,
    with_constant_column,
)
from hearthcast.llm.storage import append, create_output_dir, scratch_space
from hearthcast.llm.words import has_predecessors, window_hashes
from hearthcast.operators.relational import union_all
from hearthcast.sources import files

# Minimum count for an n-gram of each order to be included in the model. Following Katz, singleton
# trigrams are pruned and all their mass goes to the backoff, to avoid memorizing training text.
MIN_COUNTS = (1, 1, 2)

# Largest count that gets a Good-Turing discount.
_MAX_DISCOUNTED_COUNT = SPECTRUM_END - 2

# Subtracted from larger counts, so that a context with only large counts can still back off.
_RESERVED_MASS = 0.01

# Subtracted from a small count if the counts of counts are too irregular to give a valid discount.
_FALLBACK_DISCOUNT = 0.5

_END_TOKEN_HASH = 0x6A09E667F3BCC909
_MASS_SCHEMA = "shard long, keys binary, own binary, lower binary, order long"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class KatzModel:
    """Metadata for a trained Katz backoff model.

    ``discounts[order - 1][count]`` is subtracted from a count; larger counts use the last entry.
    """

    folder: str
    n_shards: int
    n_tokens: int
    n_types: int
    unknown_mass: float
    discounts: list[list[float]]

    @property
    def order(self) -> int:
        return len(self.discounts)


def compute_katz_discounts(spectrum: Sequence[int]) -> list[float]:
    """Compute the discount for each count from the frequency spectrum (counts of counts)."""
    k, discounts = _MAX_DISCOUNTED_COUNT, [0.0]
    cutoff_ratio = (k + 1) * spectrum[k + 1] / spectrum[1] if spectrum[1] else 1.0
    for count in range(1, k + 1):
        good_turing = (count + 1) * spectrum[count + 1] / max(spectrum[count], 1)
        discount = (
            (count - good_turing) / (1 - cutoff_ratio) if cutoff_ratio < 1 else 0.0
        )
        discounts.append(discount if 0 < discount < count else _FALLBACK_DISCOUNT)
    return [*discounts, _RESERVED_MASS]


def _ngram_keys(chunk: Chunk, order: int) -> np.ndarray:
    """Hash the n-gram ending at each token, unless it starts before the prior text's end token."""
    keys = window_hashes(chunk.hashes, order)
    return keys[has_predecessors(chunk.offsets, order - 2)] if order > 2 else keys


class _NgramIndex:
    """Maps a chunk's sorted distinct n-grams of one order to the token positions where they end."""

    def __init__(self, chunk: Chunk, order: int):
        self._chunk, self._order = chunk, order
        keys = _ngram_keys(chunk, order) if order > 1 else chunk.vocabulary
        keys, self._origins = sort_hashes(keys)
        self._is_new = run_start_mask(keys)
        self._ranks = np.cumsum(self._is_new.astype(np.intp))
        self._ranks -= 1

    def by_token(self, values: np.ndarray) -> np.ndarray:
        """Return the value of the n-gram ending at each token, or 0 if there is none."""
        return self._over_all_tokens(
            restore_order(values.take(self._ranks), self._origins)
        )

    def first_places(self, ngram_mask: np.ndarray) -> np.ndarray:
        """Return the first end position of each selected n-gram (n >= 2), in text order."""
        is_first = np.zeros(len(self._origins), bool)
        is_first[
            self._origins.compress(self._is_new & ngram_mask.take(self._ranks))
        ] = True
        return np.flatnonzero(self._over_all_tokens(is_first))

    def _over_all_tokens(self, values: np.ndarray) -> np.ndarray:
        if self._order == 1:
            return values.take(self._chunk.codes)
        if self._order == 2:
            return values
        padded = np.zeros(len(self._chunk.codes), values.dtype)
        padded[has_predecessors(self._chunk.offsets, self._order - 2)] = values
        return padded


def _num_passes(order: int) -> int:
    """Return the number of shuffle passes. A chunk has few distinct unigrams, so they need one."""
    return SHARD_PASSES if order > 1 else 1


class _TokenStats:
    """Per-token n-gram counts and probabilities for a chunk, built from the shard responses."""

    def __init__(self, chunk: Chunk, replies: pa.Table, model: KatzModel):
        self._replies, self._model = replies, model
        orders = range(1, model.order + 1)
        self.ngrams = {order: _NgramIndex(chunk, order) for order in orders}
        self._counts = {
            order: self._by_token(order, "counts", np.int64) for order in orders
        }

    def replied(self, order: int, column: str) -> pa.ChunkedArray:
        return self._replies[column].filter(pc.equal(self._replies["order"], order))

    def _by_token(self, order: int, column: str, dtype) -> np.ndarray:
        """Decode responses into text order once, so that later steps read memory sequentially."""
        return self.ngrams[order].by_token(
            decode_responses(self.replied(order, column), dtype)
        )

    def count(self, order: int, positions: np.ndarray) -> np.ndarray:
        return self._counts[order].take(positions)

    def seen_probability(self, order: int, positions: np.ndarray) -> np.ndarray:
        """Return the probability of tokens whose n-gram of this order is in the model."""
        count = self.count(order, positions)
        total = (
            self.count(order - 1, positions - 1) if order > 1 else self._model.n_tokens
        )
        return (
            count - np.take(self._model.discounts[order - 1], count, mode="clip")
        ) / total

    def log_probability(self, order: int, positions: np.ndarray) -> np.ndarray:
        """Return log10 probabilities, recursively backing off one order for unseen n-grams."""
        if order == 0:
            return np.full(len(positions), np.log10(self._model.unknown_mass))
        is_seen = self.count(order, positions) > 0
        seen = np.flatnonzero(is_seen)
        unseen = np.flatnonzero(~is_seen)
        unseen_pos = positions.take(unseen)
        backed_off = self.log_probability(order - 1, unseen_pos)
        if order > 1:
            backed_off += self._by_token(order - 1, "backoffs", np.float64).take(
                unseen_pos - 1
            )
        result = np.empty(len(positions))
        result[seen] = np.log10(self.seen_probability(order, positions.take(seen)))
        result[unseen] = backed_off
        return result


def _sum_by_key(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    keys, sort_idx = sort_hashes(keys)
    starts = np.flatnonzero(run_start_mask(keys))
    return [
        keys[starts],
        *(np.add.reduceat(column[sort_idx], starts) for column in values),
    ]


def _compute_context_masses(
    chunk: Chunk, replies: pa.Table, model: KatzModel
) -> pa.Table:
    """Sum the chunk's n-gram probabilities by context, at their own and the next lower order."""
    stats = _TokenStats(chunk, replies, model)
    tables = []
    for order in range(2, model.order + 1):
        is_first = flatten_binary_array(stats.replied(order, "is_first"), bool)[0]
        positions = stats.ngrams[order].first_places(is_first)
        contexts, own_mass, lower_mass = _sum_by_key(
            window_hashes(chunk.hashes, order - 1)[positions - 1],
            stats.seen_probability(order, positions),
            stats.seen_probability(order - 1, positions),
        )
        masses = partition_by_shard(
            contexts, model.n_shards, own=own_mass, lower=lower_mass
        )
        tables.append(with_constant_column(masses, "order", order - 1))
    return pa.concat_tables(tables)


def _compute_backoff_weights(masses: pa.Table) -> pa.Table:
    contexts, own_mass, lower_mass = _sum_by_key(
        flatten_binary_array(masses["keys"], np.uint64)[0],
        flatten_binary_array(masses["own"], np.float64)[0],
        flatten_binary_array(masses["lower"], np.float64)[0],
    )
    # Clamp to epsilon: the leftover mass can round to zero for a context with trillions of tokens.
    leftover, unseen = (
        np.maximum(1 - mass, np.finfo(float).eps) for mass in (own_mass, lower_mass)
    )
    row = encode_shard_row(
        masses["shard"][0].as_py(), contexts, np.log10(leftover / unseen)
    )
    return with_constant_column(row, "order", masses["order"][0].as_py())


def _estimate_model(
    counts: DataFrame, order: int, folder: str, n_shards: int, n_tokens: int
) -> KatzModel:
    spectra = [[0] * (SPECTRUM_END + 1) for _ in range(order)]
    entries = counts.select("order", F.posexplode("spectrum").alias("count", "n"))
    for ngram_order, count, n in (
        entries.groupBy("order", "count").agg(F.sum("n")).collect()
    ):
        spectra[ngram_order - 1][count] = n
    discounts = [compute_katz_discounts(spectrum) for spectrum in spectra]
    total_discount = (
        np.take(discounts[0], range(SPECTRUM_END + 1), mode="clip") @ spectra[0]
    )
    unknown_mass = float(total_discount / n_tokens) if n_tokens else 1.0
    return KatzModel(
        folder, n_shards, n_tokens, sum(spectra[0]), unknown_mass, discounts
    )


def train_model(
    docs: DataFrame,
    folder: str,
    min_counts: Sequence[int] = MIN_COUNTS,
    chunk_size: int = CHUNK_WORDS,
) -> KatzModel:
    """Train a model on the n-grams of all rows and save it to a new folder.

    ``min_counts`` has one entry per order. Null or empty text yields only the end token, and
    duplicate rows are each counted. A model trained on empty input treats every token as OOV, and
    that class has probability one.
    """
    if (
        len(min_counts) < 2
        or min_counts[0] != 1
        or list(min_counts) != sorted(min_counts)
    ):
        raise ValueError(
            "min_counts needs two orders or more, must begin with 1 and may not fall"
        )
    spark = docs.sparkSession
    folder = create_output_dir(spark, folder)
    with scratch_space(spark) as outer:
        with scratch_space(spark) as scratch:
            chunks = scratch.store(build_word_chunks(docs, chunk_size, _END_TOKEN_HASH))
            n_shards = choose_shard_count(chunks)
            tables = []
            replies = []
            for order in range(len(min_counts), 0, -1):
                keys_of, min_count = (
                    partial(_ngram_keys, order=order),
                    min_counts[order - 1],
                )
                path = scratch.new_path()
                table, reply = count_keys(
                    chunks, keys_of, n_shards, min_count, path, _num_passes(order)
                )
                tables.append(table.withColumn("order", F.lit(order)))
                replies.append(reply.withColumn("order", F.lit(order)))
            counts = union_all(tables)
            model = _estimate_model(
                counts, len(min_counts), folder, n_shards, count_words(chunks)
            )
            mass_fn = partial(_compute_context_masses, model=model)
            masses = map_responses(
                chunks, union_all(replies), mass_fn, _MASS_SCHEMA, outer.new_path()
            )
            append(counts.drop("spectrum"), f"{folder}/counts", "order")
        grouped_masses = masses.groupBy("order", "shard")
        backoffs = grouped_masses.applyInArrow(
            _compute_backoff_weights, f"{TABLE_SCHEMA}, order long"
        )
        append(backoffs, f"{folder}/backoffs", "order")
    files.write_json(spark, f"{folder}/model.json", asdict(model))
    return model


def load_model(spark: SparkSession, folder: str) -> KatzModel:
    metadata = files.read_json(spark, f"{folder}/model.json")
    if metadata is None:
        raise FileNotFoundError(f"{folder} holds no finished model")
    return KatzModel(**metadata | {"folder": folder})


def _score_chunk(chunk: Chunk, replies: pa.Table, model: KatzModel) -> pa.Table:
    stats = _TokenStats(chunk, replies, model)
    positions = np.arange(len(chunk.hashes))
    sum_by_doc = partial(np.add.reduceat, indices=chunk.offsets[:-1])
    counts = stats.count(1, positions)
    unigram_log_probs = np.log10((counts + 1) / (model.n_tokens + model.n_types + 1))
    return pa.table(
        {
            "doc_id": chunk.row_keys.field("doc_id"),
            "n_tokens": chunk.lengths,
            "n_known": sum_by_doc(counts > 0, dtype=np.int64),
            "unigram_score": sum_by_doc(unigram_log_probs),
            "score": sum_by_doc(stats.log_probability(model.order, positions)),
        }
    )


def score_documents(
    docs: DataFrame, model: KatzModel, chunk_size: int = CHUNK_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` and ``score`` (log10 probability).

    ``unigram_score`` is a baseline from a unigram model with add-one smoothing. Null or empty text
    yields only the end token. Every row is scored, including those with null or duplicate ids.
    Empty input produces an empty result.
    """
    spark = docs.sparkSession
    reader = spark.read.schema(f"{TABLE_SCHEMA}, order int")
    with scratch_space(spark) as scratch:
        chunks = scratch.store(build_word_chunks(docs, chunk_size, _END_TOKEN_HASH))
        replies = []
        for order in range(model.order, 0, -1):
            tables = {
                name: reader.parquet(f"{model.folder}/{name}").filter(
                    F.col("order") == order
                )
                for name in (
                    ["counts"] if order == model.order else ["counts", "backoffs"]
                )
            }
            keys_of = (
                partial(_ngram_keys, order=order)
                if order > 1
                else attrgetter("vocabulary")
            )
            path = scratch.new_path()
            reply = look_up_keys(
                chunks, keys_of, model.n_shards, tables, path, _num_passes(order)
            )
            replies.append(reply.withColumn("order", F.lit(order)))
        score_fn, path = partial(
            _score_chunk, model=model
        ), files.create_scratch_folder(spark)
        return map_responses(chunks, union_all(replies), score_fn, _SCORE_SCHEMA, path)
