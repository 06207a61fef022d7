"""Encodes texts as token ids using a byte-level BPE file from the ``tokenizers`` library.

These tokenizers never merge across word boundaries, so texts are split at those boundaries and
each distinct piece is encoded only once. This gives the same ids as encoding whole texts, at a
fraction of the cost.
"""

import os
import string
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hearthcast.llm.arrays import to_binary_array, flatten_binary_array

# Larger slices contain more duplicate words, which reduces the number of lookups.
ENCODE_SLICE_BYTES = 3 << 20

# About 200 MB per Python worker.
MAX_CACHED_PIECES = 1_300_000

# ASCII and Latin-1 letters, which normalisation either maps individually or leaves unchanged.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LETTER_LEAD_BYTES = sorted({letter.encode()[0] for letter in _LETTERS})
_PLAIN_WORD = f"^ ?[{_LETTERS}]+$"

# Texts are split before whitespace that follows non-whitespace, and before common punctuation that
# follows a letter.
_BEFORE_SPACE, _BEFORE_PUNCTUATION = 1, 2


def _build_split_after_table() -> np.ndarray:
    """Build a lookup table of allowed split flags, indexed by the two bytes before the split."""
    table = np.full((256, 256), _BEFORE_SPACE, np.uint8)
    spaces = filter(str.isspace, map(chr, range(0x3001)))
    for characters, flags in (
        (spaces, 0),
        (_LETTERS, _BEFORE_SPACE | _BEFORE_PUNCTUATION),
    ):
        for *prefix, last_byte in map(str.encode, characters):
            table[prefix[-1] if prefix else slice(None), last_byte] = flags
    return table.ravel()


_CAN_SPLIT_AFTER = _build_split_after_table()
_CAN_SPLIT_BEFORE = np.zeros(256, np.uint8)
_CAN_SPLIT_BEFORE[[*string.whitespace.encode()]] = _BEFORE_SPACE
_CAN_SPLIT_BEFORE[[*b'.,;:!?"()#$%&*']] = _BEFORE_PUNCTUATION

_PROBE_TEXT = "It's 12 o'clock,  Zoë said.\n\nÉTÉ (déjà vu)!! Straße  a_b\t\r\n end. "


def resolve_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def _find_split_points(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which UTF-8 texts can be split without changing their tokens."""
    raw_bytes = content.tobytes()
    flags = np.frombuffer(raw_bytes.translate(_CAN_SPLIT_BEFORE.tobytes()), np.uint8)
    candidates = np.flatnonzero(flags > 0)
    prev_two_bytes = np.ndarray(len(content), ">u2", bytes(2) + raw_bytes, strides=(1,))
    is_split = np.zeros(len(content) + 1, bool)
    is_split[candidates] = _CAN_SPLIT_AFTER.take(
        prev_two_bytes[candidates]
    ) & flags.take(candidates)
    is_split[text_offsets] = True
    # A newline between a word and a letter is a separate token.
    newlines = np.flatnonzero((content[:-1] == ord("\n")) & is_split[:-2])
    is_split[newlines + 1] |= np.isin(content[newlines + 1], _LETTER_LEAD_BYTES)
    return np.flatnonzero(is_split)


class Encoder:
    """Encodes texts and appends ``end_id`` to each. No other special tokens are added."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._end_id = end_id
        self._known: dict[bytes, bytes] = {}
        self._spelling = {ord(letter): self._spell(letter) for letter in _LETTERS}
        self._spelling[ord(" ")] = self._spell(" a")[:-1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of all texts and the per-text offsets."""
        content, text_offsets = flatten_binary_array(texts, np.uint8)
        split_points = _find_split_points(content, text_offsets)
        pieces = pc.dictionary_encode(to_binary_array(content, split_points))
        ids, id_offsets = flatten_binary_array(
            self._look_up(pieces.dictionary).take(pieces.indices), "<u4"
        )
        offsets = id_offsets[np.searchsorted(split_points, text_offsets)]
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _spell(self, text: str) -> str:
        """Apply the normalizer and pre-tokenizer to get the BPE model's input characters."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(word for word, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return each distinct piece's token ids as bytes, encoding and caching any misses."""
        if len(self._known) > MAX_CACHED_PIECES:
            self._known.clear()
        cache_keys = pieces.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, cache_keys)), pa.binary())
        is_miss = cached_ids.is_null()
        missing_keys = cache_keys[is_miss.to_numpy(zero_copy_only=False)].tolist()
        plain_mask = pc.match_substring_regex(
            pieces.filter(is_miss).view(pa.string()), _PLAIN_WORD
        )
        tokenize = self._tokenizer.model.tokenize
        new_ids = []
        for key, is_plain in zip(
            missing_keys, plain_mask.to_numpy(zero_copy_only=False), strict=True
        ):
            piece = key.decode(errors="replace")
            # A single word can skip pre-tokenization, which dominates its encoding cost.
            if is_plain:
                ids = [token.id for token in tokenize(piece.translate(self._spelling))]
            else:
                ids = self.encode_whole(piece)
            new_ids.append(array("I", ids).tobytes())
        self._known.update(zip(missing_keys, new_ids, strict=True))
        return pc.replace_with_mask(cached_ids, is_miss, pa.array(new_ids, pa.binary()))


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], Encoder]:
    """Broadcast a driver-local tokenizer file and return a function tasks call to get its encoder.

    The file is a few megabytes. Python workers reuse broadcast values across tasks, so the encoder
    is stored in the broadcast value along with its cache of encoded pieces.
    """
    definition = Path(path).read_text(encoding="utf-8")
    encoder = Encoder(definition, end_id)
    if encoder.encode(pa.array([_PROBE_TEXT]))[0][:-1].tolist() != encoder.encode_whole(
        _PROBE_TEXT
    ):
        raise ValueError(f"{path} is not a byte-level BPE that encodes word by word")
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"], end_id)
        return worker_state["encoder"]

    return get_encoder
