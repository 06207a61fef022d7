import math
import zlib
from collections import Counter, defaultdict

import pytest

from hearthcast.llm import ngram_shards
from hearthcast.llm.jobs import katz_scores
from hearthcast.llm.katz import (
    MIN_COUNTS,
    compute_katz_discounts,
    load_model,
    score_documents,
    train_model,
)
from tests.llm.corpora import (
    create_documents_df,
    lower,
    generate_text,
    read_stored_rows,
    split_words,
)

END_TOKEN = " "


def tokenize(text: str | None) -> list[str]:
    return [*split_words(lower(text)), END_TOKEN]


class ReferenceKatz:
    """Reference Katz backoff model that stores n-grams as tuples of words."""

    def __init__(self, texts, min_counts=MIN_COUNTS):
        self.order = len(min_counts)
        self.counts = Counter()
        for text in texts:
            for ngram in self.ngrams(text):
                self.counts.update(ngram[start:] for start in range(len(ngram) + 1))
        count_of_counts = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )
        discounts = [
            compute_katz_discounts([count_of_counts[n, c] for c in range(8)])
            for n in range(self.order + 1)
        ]
        self.seen, self.weights = defaultdict(dict), {}
        for ngram, count in self.counts.items():
            if ngram and count >= min_counts[len(ngram) - 1]:
                discounted_count = count - discounts[len(ngram)][min(count, 6)]
                self.seen[ngram[:-1]][ngram[-1]] = (
                    discounted_count / self.counts[ngram[:-1]]
                )
        self.unknown = 1 - math.fsum(self.seen[()].values())
        for context in sorted(filter(None, self.seen), key=len):
            lower_order_mass = math.fsum(
                self.probability(context[1:], word) for word in self.seen[context]
            )
            self.weights[context] = (1 - math.fsum(self.seen[context].values())) / (
                1 - lower_order_mass
            )

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = (END_TOKEN, *tokenize(text))
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, context: tuple, word: str) -> float:
        if word in self.seen.get(context, ()):
            return self.seen[context][word]
        if not context:
            return self.unknown
        return self.weights.get(context, 1) * self.probability(context[1:], word)

    def score(self, text: str | None) -> float:
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.ngrams(text)
        )


def reference_scores(rows) -> list[tuple]:
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    model = ReferenceKatz(text for doc_id, text, _ in rows if not is_held_out(doc_id))
    n_train_tokens = model.counts[()]
    vocab_size = len(model.seen[()])
    scores = []
    for doc_id, text, _ in rows:
        counts = [model.counts[token,] for token in tokenize(text)]
        unigram_score = sum(
            math.log10((count + 1) / (n_train_tokens + vocab_size + 1))
            for count in counts
        )
        token_stats = len(counts), sum(map(bool, counts)), n_train_tokens
        scores.append(
            (
                doc_id,
                is_held_out(doc_id),
                *token_stats,
                unigram_score,
                model.score(text),
            )
        )
    return scores


def test_scores_match_reference_model(spark, corpus):
    def sort_rows(rows) -> list:
        return sorted((str(tuple(row[:5])), *row[5:]) for row in rows)

    actual = sort_rows(katz_scores(spark, corpus).collect())
    expected = sort_rows(reference_scores(read_stored_rows(corpus)))
    assert [row[0] for row in actual] == [row[0] for row in expected]
    assert [row[1:] for row in actual] == [
        pytest.approx(row[1:], rel=1e-9) for row in expected
    ]


def test_discounts_follow_good_turing_and_sum_to_singleton_mass():
    count_of_counts = [0, 1000, 300, 140, 80, 55, 40, 200]
    discounts = compute_katz_discounts(count_of_counts)
    assert discounts[1:3] == pytest.approx([(1 - 0.6) / 0.76, (2 - 1.4) / 0.76])
    assert sum(
        discounts[count] * count_of_counts[count] for count in range(1, 6)
    ) == pytest.approx(1000)


def test_multi_chunk_model_is_normalized_and_beats_unigram_baseline(
    spark, out_dir, monkeypatch
):
    def generate_phrases(seed: int) -> str:
        return " ".join(
            generate_text(word, 3, 300) for word in generate_text(seed, 15, 200).split()
        )

    train_texts = [generate_phrases(n) for n in range(150)]
    held_out_texts = [generate_phrases(-n) + " new" for n in range(1, 30)]
    train_df = create_documents_df(spark, enumerate(train_texts))
    min_counts = (1, 1, 1, 1)
    train_model(train_df, out_dir, min_counts, chunk_size=500)
    reference = ReferenceKatz(train_texts, min_counts)
    for context in [(), *list(reference.weights)[::50]]:
        total = sum(
            reference.probability(context, word)
            for word in [*reference.seen[()], "unknown"]
        )
        assert total == pytest.approx(1, abs=1e-12)

    # Simulate scoring a much larger corpus so that each shard is served by several replicas.
    monkeypatch.setattr(ngram_shards, "KEYS_PER_SHARD", 10)
    held_out_df = create_documents_df(spark, enumerate(held_out_texts))
    actual = (
        score_documents(held_out_df, load_model(spark, out_dir), 200)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in actual] == pytest.approx(
        list(map(reference.score, held_out_texts)), rel=1e-10
    )
    assert all(row.score > row.unigram_score for row in actual)
    with pytest.raises(FileExistsError):
        train_model(train_df, out_dir)


@pytest.mark.parametrize("min_counts", [(1,), (2, 2), (1, 3, 2)])
def test_rejects_min_counts_that_break_backoff(spark, out_dir, min_counts):
    with pytest.raises(ValueError, match="min_counts"):
        train_model(create_documents_df(spark, []), out_dir, min_counts)
