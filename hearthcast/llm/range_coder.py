"""An adaptive context-mixing range coder for one block of token ids.

Three predictions are mixed for each id: the id frequencies seen so far (order 0), the id that last
followed the previous id (order 1), and the id that last followed the previous two (order 2). The
mixing weights are learned online, separately for each confidence state of the order-1 and order-2
predictions. The decoder rebuilds the same model from its own output, so no model is stored.

A block is split into lanes that share the model and advance in lockstep, each with its own range
coder. Each step is therefore a few vectorized operations over thousands of ids.
"""

from typing import NamedTuple

import numpy as np

from hearthcast.llm.arrays import lengths_to_offsets

IDS_PER_LANE = 512

_FREQUENCY_BITS = 18
_WEIGHT_BITS = 10
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_PAIR_SLOTS = 1 << 17

# A prediction is stored as symbol * 4 + streak, where streak counts consecutive hits, capped at 3.
# The mixer state combines the two streaks with whether the predictions agree.
_STATES = 4 * 4 * 2

# Steps between frequency updates and between weight updates, after warm-up.
_REFRESH_STEPS = 32
_WEIGHT_UPDATE_STEPS = 8


class EncodedIds(NamedTuple):
    """An encoded block: a bitmap of the ids present, per-lane digit counts, and 32-bit digits."""

    alphabet: bytes
    lane_digits: bytes
    digits: bytes


class _ProbabilityModel:
    """Maps each symbol to an interval in [0, 2^28) proportional to its mixed probability."""

    def __init__(self, n_symbols: int, n_lanes: int):
        self._step = 0
        self._counts = np.ones(n_symbols, np.int64)
        self._uncounted: list[np.ndarray] = []
        self._credit = np.full((3, _STATES), 1 << _WEIGHT_BITS, np.int64)
        self._tables = [np.zeros(n_symbols, np.int32), np.zeros(_PAIR_SLOTS, np.int32)]
        self._contexts = [np.zeros(n_lanes, np.intp)] * 2
        self._set_frequencies()
        self._set_weights()
        self._predict()

    def find(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain the given points."""
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(len(self._counts), dtype="i4"), self._frequencies
            )
        (pred1, pred2), (weight0, mass1, mass2) = self._guesses, self._mix
        # Remove each prediction's probability mass to map the points to the order-0 distribution.
        start1 = weight0 * self._starts[pred1] + mass2 * (pred2 < pred1)
        points = np.maximum(np.minimum(points, start1), points - mass1)
        points = np.maximum(
            np.minimum(points, weight0 * self._starts[pred2]), points - mass2
        )
        return self._symbol_at[(points // weight0).astype(np.intp)].astype(np.intp)

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each symbol's interval, and update the model."""
        symbols_i32 = symbols.astype(np.int32)
        weight0, *masses = self._mix
        start = weight0 * self._starts[symbols]
        contributions = [weight0 * self._frequencies[symbols]]
        for order, (pred, mass) in enumerate(zip(self._guesses, masses, strict=True)):
            is_hit = (pred == symbols_i32).astype(np.int32)
            start += mass * (pred < symbols_i32)
            contributions.append(mass * is_hit)
            streak = self._streaks[order] + 1
            streak -= streak >> 2
            self._tables[order][self._contexts[order]] = (symbols_i32 << 2) | (
                streak * is_hit
            )
        width = contributions[0] + contributions[1] + contributions[2]

        self._step += 1
        self._uncounted.append(symbols)
        is_warmup_step = self._step.bit_count() == 1
        if is_warmup_step or self._step % _WEIGHT_UPDATE_STEPS == 0:
            self._give_credit(contributions, width)
        if is_warmup_step or self._step % _REFRESH_STEPS == 0:
            self._count()
        self._contexts = [
            symbols,
            (self._contexts[0] * 40503 + symbols) & (_PAIR_SLOTS - 1),
        ]
        self._predict()
        return start.astype(np.uint64), width.astype(np.uint64)

    def _predict(self) -> None:
        entries = [
            table[ctx] for table, ctx in zip(self._tables, self._contexts, strict=True)
        ]
        self._guesses = [entry >> 2 for entry in entries]
        self._streaks = [entry & 3 for entry in entries]
        preds_agree = self._guesses[0] == self._guesses[1]
        self._state = (
            self._streaks[0] * 8 + self._streaks[1] * 2 + preds_agree
        ).astype(np.intp)
        self._mix = [weights[self._state] for weights in self._weights]

    def _count(self) -> None:
        self._counts += np.bincount(
            np.concatenate(self._uncounted), minlength=len(self._counts)
        )
        self._uncounted.clear()
        self._set_frequencies()

    def _set_frequencies(self) -> None:
        scale = (1 << _FREQUENCY_BITS) - len(self._counts)
        self._frequencies = (1 + self._counts * scale // self._counts.sum()).astype(
            np.int32
        )
        self._starts = lengths_to_offsets(self._frequencies).astype(np.int32)
        self._symbol_at = None

    def _give_credit(self, contributions: list[np.ndarray], width: np.ndarray) -> None:
        """Update the mixing weights with one online expectation-maximisation step.

        Integer arithmetic keeps the result deterministic across machines.
        """
        self._credit -= self._credit >> 3
        for responsibilities, contribution in zip(
            self._credit, contributions, strict=True
        ):
            np.add.at(
                responsibilities,
                self._state,
                (contribution.astype(np.int64) << _WEIGHT_BITS) // width,
            )
        self._set_weights()

    def _set_weights(self) -> None:
        scale = (1 << _WEIGHT_BITS) - len(self._credit)
        self._weights = (1 + self._credit * scale // self._credit.sum(axis=0)).astype(
            np.int32
        )
        self._weights[1:] <<= _FREQUENCY_BITS


def _lane_shape(n_ids: int) -> tuple[int, int]:
    """Return ``(n_lanes, n_steps)`` for a block of ``n_ids`` token ids."""
    n_lanes = -(-n_ids // IDS_PER_LANE)
    return n_lanes, -(-n_ids // n_lanes)


def encode_ids(ids: np.ndarray) -> EncodedIds:
    """Encode a non-empty array of token ids with a freshly initialised model."""
    is_present = np.zeros(int(ids.max()) + 1, bool)
    is_present[ids] = True
    n_symbols = int(is_present.sum())
    if n_symbols > 1 << _FREQUENCY_BITS:
        raise ValueError(f"a block cannot hold {n_symbols} different ids")
    n_lanes, n_steps = _lane_shape(len(ids))
    id_to_symbol = np.cumsum(is_present) - 1
    model = _ProbabilityModel(n_symbols, n_lanes)

    low, range_size = np.zeros(n_lanes, np.uint64), np.full(
        n_lanes, 2**64 - 1, np.uint64
    )
    carry = np.zeros(n_lanes, bool)
    # Per-lane output digits. The upper 32 bits of each entry hold its pending carry.
    digits = np.zeros(n_lanes * (n_steps + 2), np.uint64)
    lane_offsets = np.arange(n_lanes) * (n_steps + 2)
    cursor = lane_offsets.copy()

    def emit_digit(lanes: np.ndarray) -> None:
        lane_low, pos = low[lanes], cursor[lanes]
        digits[pos] = (lane_low >> 32) | (carry[lanes].astype(np.uint64) << 32)
        low[lanes], cursor[lanes], carry[lanes] = lane_low << 32, pos + 1, False
        range_size[lanes] <<= 32

    for step_ids in np.resize(ids, (n_lanes, n_steps)).T.copy():
        start, width = model.advance(id_to_symbol[step_ids])
        range_size >>= _TOTAL_BITS
        start *= range_size
        low += start
        carry |= low < start
        range_size *= width
        emit_digit(np.flatnonzero(range_size < 2**32))
    for _ in range(2):
        emit_digit(np.arange(n_lanes))

    lane_digits = cursor - lane_offsets
    digits = digits.reshape(n_lanes, -1)[np.arange(n_steps + 2) < lane_digits[:, None]]
    while (carries := digits >> 32).any():
        digits &= 2**32 - 1
        digits[:-1] += carries[1:]
    parts = np.packbits(is_present), lane_digits.astype("<u2"), digits.astype("<u4")
    return EncodedIds(*(part.tobytes() for part in parts))


def decode_ids(encoded: EncodedIds, n_ids: int) -> np.ndarray:
    alphabet = np.flatnonzero(
        np.unpackbits(np.frombuffer(encoded.alphabet, np.uint8))
    ).astype("<u4")
    digits = np.frombuffer(encoded.digits, "<u4")
    n_lanes, n_steps = _lane_shape(n_ids)
    model = _ProbabilityModel(len(alphabet), n_lanes)

    cursor = lengths_to_offsets(np.frombuffer(encoded.lane_digits, "<u2"))[:-1] + 2
    # Offset of the code value from the lower bound of the range.
    code_offset = (digits[cursor - 2].astype(np.uint64) << 32) | digits[cursor - 1]
    range_size = np.full(n_lanes, 2**64 - 1, np.uint64)
    decoded_ids = np.empty((n_steps, n_lanes), "<u4")
    for step_ids in decoded_ids:
        range_size >>= _TOTAL_BITS
        symbols = model.find((code_offset // range_size).astype(np.int32))
        step_ids[:] = alphabet[symbols]
        start, width = model.advance(symbols)
        code_offset -= start * range_size
        range_size *= width
        lanes = np.flatnonzero(range_size < 2**32)
        pos = cursor[lanes]
        code_offset[lanes], cursor[lanes] = (code_offset[lanes] << 32) | digits[
            pos
        ], pos + 1
        range_size[lanes] <<= 32
    return decoded_ids.T.ravel()[:n_ids]
