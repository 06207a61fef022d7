import zlib
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st

from hearthcast.llm.jobs import PACKING_TOKENIZER, packed_pieces
from hearthcast.llm.packing import assemble_sequences, pack_documents, plan_patterns
from hearthcast.llm.tokens import resolve_tokenizer_path
from tests.llm.corpora import create_documents_df, read_stored_rows
from tests.llm.test_token_files import plain_ids


def get_sequence_lengths(pieces) -> list[int]:
    """Return the token count of each sequence, asserting that pieces have no overlaps or gaps."""
    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(spans_by_sequence) == list(range(len(spans_by_sequence)))
    sequence_lengths = []
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        sequence_lengths.append(sum(lengths))
    return sequence_lengths


def test_every_token_is_packed_exactly_once(spark, corpus):
    expected = Counter()
    for doc_id, text, _ in read_stored_rows(corpus):
        token_bytes = plain_ids(text, PACKING_TOKENIZER, end_id=0)
        for offset in range(0, len(token_bytes), 4096):
            piece = token_bytes[offset : offset + 4096]
            expected[
                doc_id,
                offset // 4,
                len(piece) // 4,
                zlib.crc32(piece),
                len(token_bytes) // 4,
            ] += 1
    pieces = packed_pieces(spark, corpus).collect()
    assert Counter(piece[:5] for piece in pieces) == expected
    sequence_lengths = get_sequence_lengths(pieces)
    assert max(sequence_lengths, default=0) <= 1024
    assert sum(sequence_lengths) >= 0.97 * 1024 * len(sequence_lengths)


def test_patterns_use_worst_fit_decreasing():
    patterns = plan_patterns({7: 2, 6: 1, 3: 2, 2: 9}, capacity=10)
    assert {pattern.lengths: pattern.count for pattern in patterns} == {
        (7, 3): 1,
        (7, 2): 1,
        (6, 3): 1,
        (2, 2, 2, 2, 2): 1,
        (2, 2, 2): 1,
    }


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_patterns_cover_histogram_with_bounded_pattern_count(histogram):
    patterns = plan_patterns(histogram, capacity=32)
    packed_counts = Counter()
    for pattern in patterns:
        assert pattern.used == sum(pattern.lengths) <= 32
        for length in pattern.lengths:
            packed_counts[length] += pattern.count
    assert packed_counts == histogram
    assert len(patterns) <= 2 * len(histogram)


def test_skewed_lengths_fill_sequences_and_only_odd_lengths_are_padded(
    spark, as_if_large
):
    rows = [*((n, "a b c") for n in range(3001)), (-1, " ".join("abcdefghijklmn"))]
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    packed_df = pack_documents(
        create_documents_df(spark, rows), tokenizer_path, end_id=0, capacity=16
    )
    short_ids, long_ids = (
        plain_ids(text, PACKING_TOKENIZER, 0) for _, text in rows[-2:]
    )
    sequences = assemble_sequences(packed_df, pad_id=258, capacity=16).collect()
    padded_ids = long_ids + (258).to_bytes(4, "little")
    assert Counter(row.ids for row in sequences) == {
        short_ids * 4: 750,
        short_ids: 1,
        padded_ids: 1,
    }
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(-1, 3001)
    )
