"""PII detection tests. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from hearthcast.llm.jobs import personal_data_spans
from hearthcast.llm.pii import (
    classify_spans,
    find_candidates,
    fit_label_model,
    train_span_model,
)
from tests.llm.corpora import create_documents_df, generate_text, read_stored_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_digits = "".join(
            str(digit << position % 2)
            for position, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return [span for *_, span in sorted(matches)]


def assert_base_spans_match(spark, data_dir: str) -> None:
    actual = personal_data_spans(spark, data_dir).collect()
    expected = Counter()
    spans_by_doc = {
        (row.doc_id, row.base_sha256): row.spans.split(",") for row in actual
    }
    for doc_id, text, _ in read_stored_rows(data_dir):
        spans = reference_spans(text)
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        kind_counts = Counter(span.split(":")[0] for span in spans)
        expected[doc_id, *(kind_counts[kind] for kind in PATTERNS), digest] += 1
        assert set(spans) <= set(spans_by_doc[doc_id, digest])
        assert re.search("[0-9@]", text or "") or spans_by_doc[doc_id, digest] == [""]
    assert Counter(row[:6] for row in actual) == expected


def test_base_spans_match_brute_force_and_plain_prose_has_no_spans(spark, corpus):
    assert_base_spans_match(spark, corpus)


def test_pattern_edge_cases(spark, tmp_path):
    texts = [
        "😀é a@b.c_d@e.f a@b a@@b.c",
        "255.255.255.255 256.1.1.1.1 1.2.3.4.5 0000255.0.0.0 ١.٢.٣.٤",
        "4111 1111-1111 1111, 4111111111111112, 9 4111111111111111, 4111  111111111111",
        "+1 (234) 567-890, +123456789, +378282246310005, +1234567890123456",
        "1.2.3.4@host.example 4111111111111111@host.example",
    ]
    rng = random.Random(0)
    fragments = [*"..@@+ -(a9\n", "1.2", "25", "00", "4111111111111111", "b.c"]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_base_spans_match(spark, str(tmp_path))


def test_long_repetitive_text_is_scanned_in_linear_time(spark):
    texts = [
        fragment * 150_000 + " x@y.z"
        for fragment in ("a", "1", "1 ", "a-", "Ab ", "+1(", "a.")
    ]
    candidates_df = find_candidates(
        create_documents_df(spark, enumerate([*texts, "9" * 5000 + ".1.1.1 x@y.z"]))
    )
    base_spans_df = candidates_df.selectExpr(
        "filter(candidates, span -> span.is_base).value AS values"
    )
    assert [row.values for row in base_spans_df.collect()] == [["x@y.z"]] * 8


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, np.zeros(len(patterns), bool), counts)
    assert model.prevalence == pytest.approx(0.3, abs=0.02)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)


def generate_mentions(seed: int) -> list[tuple[str, str | None]]:
    """Return (phrase, PII kind or None) pairs for phrases that no base pattern accepts."""
    rng = random.Random(seed)
    a = rng.randrange(201, 660)
    b = rng.randrange(200, 999)
    c = rng.randrange(1000, 9999)
    full_name = (
        f"{rng.choice(['Anna', 'James', 'Maria'])} {generate_text(seed, 1).title()}"
    )
    return [
        (f"call ({a}) {b}-{c}", "phone"),
        (f"order {a}-{b}-{c} units", None),
        (f"SSN: {a}-{b // 10}-{c}", "national_id"),
        (f'token = "{rng.randbytes(20).hex()}"', "secret"),
        (f"see part-{c}-of-the-long-story", None),
        (f"write to {generate_text(seed, 1)} [at] example [dot] com", "email"),
        (f"Dr. {full_name} said", "name"),
        (f"the {generate_text(seed, 1).title()} Public License", None),
        (f"ISBN 978-{a}-{b}-{c}", None),
        (f"version 10.0.{c}.{b}", None),
    ]


def test_classifier_accuracy_on_held_out_documents(spark):
    def build_candidates(seeds: range):
        texts = [
            f"{generate_text(m, 9)} {m[0]} {generate_text(s, 9)}"
            for s in seeds
            for m in generate_mentions(s)
        ]
        return find_candidates(create_documents_df(spark, enumerate(texts)))

    model = train_span_model(build_candidates(range(150)), max_training_spans=100)
    held_out_seeds = range(150, 180)
    rows = (
        classify_spans(build_candidates(held_out_seeds), model)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        [kind] if kind else []
        for seed in held_out_seeds
        for _, kind in generate_mentions(seed)
    ]
    predicted = [[span.kind for span in row.spans] for row in rows]
    assert np.mean([a == b for a, b in zip(predicted, expected, strict=True)]) >= 0.95
