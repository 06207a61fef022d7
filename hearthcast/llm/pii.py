"""Detect PII using weak supervision, with no labelled training data.

Regex, gazetteer and context labelers vote on every candidate span. Expectation-maximisation over
the vote counts estimates each labeler's accuracy for each PII kind, and from that the probability
that a span is PII (Dawid and Skene, 1979). These soft labels train a logistic regression classifier
on shape and context features, which also classifies spans on which every labeler abstained.
"""

import json
import logging
import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.corpus import doc_id_column, text_column
from hearthcast.llm.pii_candidates import find_candidate_spans
from hearthcast.llm.pii_labelers import LABELERS, apply_labelers
from hearthcast.llm.storage import keep

log = logging.getLogger(__name__)

# Approximate cap on the number of spans sampled per kind to train the classifier.
MAX_TRAINING_SPANS = 20_000

# Prior on labeler accuracy, and its weight as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
_EM_STEPS = 200

_FEATURE_SLOTS = 4096
_GRADIENT_STEPS = 200
_LEARNING_RATE = 0.3
_PENALTY = 0.5


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _logit(probability):
    return np.log(probability / (1 - probability))


class LabelModel(NamedTuple):
    """The PII prevalence among one kind's candidates, and each labeler's accuracy on that kind."""

    prevalence: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray, is_base: np.ndarray) -> np.ndarray:
        probabilities = _sigmoid(
            _logit(self.prevalence) + votes @ _logit(self.accuracies)
        )
        return np.where(is_base, 1.0, probabilities)


def fit_label_model(
    votes: np.ndarray, is_base: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit a label model by expectation-maximisation over distinct vote rows weighted by ``counts``.

    Base spans are fixed as positives and labeler accuracies are floored at 0.5. Both constraints
    prevent label switching.
    """
    model = LabelModel(0.5, np.full(votes.shape[1], _PRIOR_ACCURACY))
    for _ in range(_EM_STEPS):
        pii_counts = model.posterior(votes, is_base) * counts
        n_correct = pii_counts @ (votes > 0) + (counts - pii_counts) @ (votes < 0)
        n_votes = counts @ (votes != 0)
        accuracies = (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            n_votes + _PRIOR_VOTES
        )
        model = LabelModel(
            (pii_counts.sum() + 1) / (counts.sum() + 2), np.maximum(accuracies, 0.5)
        )
    return model


def fit_classifier(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression on soft targets using AdaGrad.

    Each row of ``features`` holds one span's hashed feature indices.
    """
    weights = np.zeros(_FEATURE_SLOTS)
    squared_grad_sum = np.full(_FEATURE_SLOTS, 1e-9)
    for _ in range(_GRADIENT_STEPS):
        errors = _sigmoid(weights[features].sum(axis=1)) - targets
        feature_errors = np.repeat(errors, features.shape[1])
        gradient = (
            np.bincount(features.ravel(), feature_errors, _FEATURE_SLOTS)
            + _PENALTY * weights
        )
        squared_grad_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return weights


def _hash_features(span: Column) -> Column:
    """Hash a span's shape, word and context features to indices, namespaced by kind."""
    shape = span.value
    for pattern, replacement in (
        (r"\p{Ll}++", "a"),
        (r"\p{Lu}++", "A"),
        ("[0-9]", "9"),
    ):
        shape = F.regexp_replace(shape, pattern, replacement)
    before = F.lower(span.before)
    after = F.lower(span.after)
    features = [
        span.passes_check,
        F.substring(shape, 1, 20),
        F.length(span.value),
        F.substring(span.value, 1, 2),
        F.regexp_extract(span.value, r"^\p{L}++", 0),
        F.substring_index(span.value, " ", -1),
        F.regexp_extract(before, r"(\p{L}++)\P{L}*+$", 1),
        F.regexp_extract(before, r"(\p{L}++)\P{L}++\p{L}++\P{L}*+$", 1),
        F.regexp_extract(before, r"\p{Punct}*+ ?$", 0),
        F.regexp_extract(after, r"\p{L}++", 0),
        F.substring(after, 1, 1),
    ]
    hashes = (
        F.hash(span.kind, F.lit(index), feature)
        for index, feature in enumerate(features)
    )
    return F.array(*(F.pmod(value, F.lit(_FEATURE_SLOTS)) for value in hashes))


class SpanModel(NamedTuple):
    label_models: dict[str, LabelModel]
    weights: np.ndarray


def find_candidates(docs_df: DataFrame) -> DataFrame:
    """Extract and materialize each row's ``doc_id`` and ``candidates``."""
    return keep(
        docs_df.select(
            doc_id_column(docs_df),
            find_candidate_spans(text_column(docs_df)).alias("candidates"),
        )
    )


def train_span_model(
    candidates_df: DataFrame, max_training_spans: int = MAX_TRAINING_SPANS
) -> SpanModel:
    """Train on the output of ``find_candidates``, estimating labeler accuracies from all votes."""
    span = F.col("span")
    spans_df = candidates_df.select("doc_id", F.explode("candidates").alias("span"))
    votes_df = spans_df.select(
        "*", "span.kind", "span.is_base", apply_labelers(span).alias("votes")
    ).filter("is_base OR exists(votes, vote -> vote <> 0)")
    # Each labeler has only three possible votes, which bounds the rows collected to the driver.
    vote_counts_by_kind = defaultdict(list)
    for kind, *count_row in sorted(
        votes_df.groupBy("kind", "votes", "is_base").count().collect()
    ):
        vote_counts_by_kind[kind].append(count_row)
    if not vote_counts_by_kind:
        return SpanModel({}, np.zeros(_FEATURE_SLOTS))

    label_models, sample_modulus = {}, F.lit(1)
    for kind, rows in vote_counts_by_kind.items():
        votes, is_base, counts = map(np.array, zip(*rows, strict=True))
        label_models[kind] = fit_label_model(votes, is_base, counts)
        accuracies = zip(LABELERS, label_models[kind].accuracies, strict=True)
        log.info(
            "%s: %s",
            kind,
            ", ".join(f"{f.__name__} {accuracy:.2f}" for f, accuracy in accuracies),
        )
        downsample_factor = math.ceil(counts.sum() / max_training_spans)
        sample_modulus = F.when(span.kind == kind, downsample_factor).otherwise(
            sample_modulus
        )

    sampled_df = votes_df.filter(F.xxhash64("doc_id", "span") % sample_modulus == 0)
    training_df = sampled_df.select(
        "kind", "votes", "is_base", _hash_features(span).alias("features")
    )
    rows = sorted(training_df.collect())
    targets = [
        label_models[row.kind].posterior(np.array(row.votes), row.is_base)
        for row in rows
    ]
    features = np.array([row.features for row in rows])
    return SpanModel(label_models, fit_classifier(features, np.array(targets)))


def classify_spans(
    candidates_df: DataFrame, model: SpanModel, threshold: float = 0.5
) -> DataFrame:
    """Filter the output of ``find_candidates`` to base spans and spans above ``threshold``."""
    weights = F.from_json(
        F.lit(json.dumps(model.weights.round(5).tolist())), "array<double>"
    )

    def score_span(span: Column) -> Column:
        log_odds = F.aggregate(
            _hash_features(span), F.lit(0.0), lambda acc, index: acc + weights[index]
        )
        probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
        fields = (
            span[name].alias(name) for name in ("kind", "start", "end", "is_base")
        )
        return F.struct(*fields, probability)

    scored_spans = F.transform("candidates", score_span)
    spans = F.filter(
        scored_spans, lambda span: span.is_base | (span.probability > threshold)
    )
    return candidates_df.select("doc_id", spans.alias("spans"))


def find_personal_data(
    docs_df: DataFrame, max_training_spans: int = MAX_TRAINING_SPANS
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, using a model trained on the same documents.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, an ``is_base``
    flag, and the classifier's ``probability``. Spans are sorted by start, then kind, and may
    overlap. Null or empty text has no spans. Every row is scanned, including rows with null or
    duplicate ids. Empty input returns an empty result.
    """
    candidates_df = find_candidates(docs_df)
    return classify_spans(
        candidates_df, train_span_model(candidates_df, max_training_spans)
    )
