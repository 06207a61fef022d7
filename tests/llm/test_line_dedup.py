import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from hearthcast.llm.jobs import repeated_lines
from hearthcast.llm.line_dedup import (
    build_index,
    drop_repeated_lines,
    hash_lines,
    probe_index,
)
from hearthcast.llm.perfect_hash import PerfectHash
from hearthcast.llm.storage import scratch_space
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    collect_row_counts,
    get_reference_result,
    create_documents_df,
    lower,
    generate_text,
    read_stored_rows,
)

BANNER = "This banner stands on a great many pages of the web."


def reference_line_dedup(rows) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return lower(line).strip(" \t\n\v\f\r")

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text, *_ in rows]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_line[normalize_line(line)] |= {doc_id} - {None}
    keep_id_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    cleaned_rows = []
    for doc_id, lines in doc_lines:
        retained_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        cleaned_rows.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return cleaned_rows


def test_digests_match_brute_force(spark, corpus):
    cleaned_rows = reference_line_dedup(read_stored_rows(corpus))
    expected = Counter(
        (*row, hashlib.sha256(text.encode()).hexdigest()) for *row, text in cleaned_rows
    )
    assert collect_row_counts(repeated_lines(spark, corpus), "*") == expected


def test_digests_match_sql_definition(spark, larger_sample):
    expected = get_reference_result(larger_sample, "repeated_lines")
    assert_same_rows(repeated_lines(spark, larger_sample), expected)


def test_length_and_frequency_thresholds_with_skewed_line(spark, as_if_large):
    rows = [
        (n, f"{BANNER}\n{generate_text(n, 12)}\n\n {BANNER.upper()}\r")
        for n in range(100, 500)
    ]
    rows += [(n, "é" * 39 + "\n" + "é" * 40 + "\n") for n in range(5)]
    rows += [(n, "É" * 40) for n in [5, 6, 7, 8, 8, None]]
    rows += [
        (None, BANNER),
        (9, BANNER),
        (9, BANNER),
        (9, f"other\n{BANNER}"),
        (10, None),
    ]
    actual = collect_row_counts(
        drop_repeated_lines(create_documents_df(spark, rows)), "*"
    )
    assert actual == Counter(reference_line_dedup(rows))
    assert actual[3, 3, 1, "é" * 39 + "\n"] == 1 and actual[9, 1, 1, ""] == 2


def test_fingerprints_reject_lines_not_in_index(spark):
    index = build_index(
        hash_lines(create_documents_df(spark, [(n, BANNER) for n in range(5)]))
    )
    text = "\n".join([*(generate_text(n, 15) for n in range(5000)), BANNER])
    with scratch_space(spark) as scratch:
        matches_df = probe_index(
            hash_lines(create_documents_df(spark, [(7, text)])), index, scratch
        )
        assert collect_row_counts(matches_df, "row_key.doc_id", "line_no") == {
            (7, 5000): 1
        }


@pytest.mark.parametrize("n_keys", [0, 1, 2, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.column_stack(np.divmod(np.arange(n_keys, dtype=np.uint64), np.uint64(7)))
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert 8 * len(perfect_hash.bits) <= 3.5 * n_keys + 256
