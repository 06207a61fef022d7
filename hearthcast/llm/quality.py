"""Rule-based document quality filtering and host-level blocking.

A host that mostly serves low-quality documents also serves some that no rule catches. Failures are
therefore aggregated by domain, each domain's failure rate is shrunk towards a beta prior fitted
across all domains, and the resulting block flag is joined back to the domain's documents.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.arrays import (
    dense_ranks,
    offsets_to_row_indices,
    splitmix64_finalize,
)
from hearthcast.llm.corpus import row_key, text_column
from hearthcast.llm.storage import keep
from hearthcast.llm.words import Words, has_predecessors, map_texts, window_hashes

# Maps each rule name to the SQL condition under which a document fails it.
RULES = {
    "too_short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "capitals": "100 * n_capitals > 50 * word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}

MAX_HOST_FAILURE_RATE = 0.5

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH = (2.0, 1000.0)

_REPEAT_WINDOW = 3
_WORD_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_repeat_words")

# Whitespace and UTF-8 continuation bytes do not count as word characters.
_UNCOUNTED, _SYMBOL, _CAPITAL, _OTHER = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[[*b" \t\n\v\f\r", *range(0x80, 0xC0)]] = _UNCOUNTED
_BYTE_CLASSES[[*b"#*$%&|<>"]] = _SYMBOL
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _CAPITAL


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    text_indices = offsets_to_row_indices(words.offsets)
    ngram_ends = np.flatnonzero(has_predecessors(words.offsets, _REPEAT_WINDOW - 1))
    ngram_hashes = window_hashes(words.hashes(), _REPEAT_WINDOW) ^ splitmix64_finalize(
        text_indices.view(np.uint64)
    )
    ranks = dense_ranks(ngram_hashes[ngram_ends])
    repeated_ends = ngram_ends[np.bincount(ranks)[ranks] > 1]
    covered = np.zeros(len(text_indices), bool)
    for lag in range(_REPEAT_WINDOW):
        covered[repeated_ends - lag] = True
    return np.bincount(text_indices[covered], minlength=len(words.offsets) - 1)


def _compute_word_signals(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    counts = words.count_bytes(_BYTE_CLASSES)
    signals = [
        np.diff(words.offsets),
        counts.sum(axis=1) - counts[:, _UNCOUNTED],
        counts[:, _SYMBOL],
        counts[:, _CAPITAL],
        _count_repeated_words(words),
    ]
    return pa.StructArray.from_arrays(signals, _WORD_SIGNALS)


def extract_domain(source: Column) -> Column:
    """Return a URL's host without a leading ``www.``. Non-URL sources are returned unchanged."""
    host = F.lower(F.try_parse_url(source, F.lit("HOST")))
    return F.coalesce(F.regexp_replace(host, r"^www\.", ""), source)


def apply_rules(docs_df: DataFrame) -> DataFrame:
    """Return each row's ``row_key``, ``domain``, text statistics and ``failed_rules`` names."""
    text = text_column(docs_df)
    signals = map_texts(
        text, _compute_word_signals, ", ".join(f"{name} long" for name in _WORD_SIGNALS)
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    signals_df = docs_df.select(
        row_key(docs_df),
        extract_domain(docs_df["source"].cast("string")).alias("domain"),
        signals.alias("signals"),
        lines.alias("lines"),
    ).select(
        "row_key",
        "domain",
        "signals.*",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
    )
    failures = [F.when(F.expr(condition), name) for name, condition in RULES.items()]
    return signals_df.withColumn("failed_rules", F.array_compact(F.array(*failures)))


class BetaPrior(NamedTuple):
    mean: float
    strength: float


def fit_prior(hosts_df: DataFrame) -> BetaPrior:
    """Fit a beta prior to the host failure rates (``n_failed / n_docs``) by the method of moments.

    Hosts are weighted equally regardless of size. The sampling variance from small hosts is
    subtracted, so hosts with similar underlying rates produce a strong prior.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, sampling_noise = hosts_df.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH
    if not variance or sampling_noise == 1:
        return BetaPrior(mean or 0.0, max_strength)
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return BetaPrior(mean, min(max(strength, min_strength), max_strength))


def evaluate_hosts(
    rule_results_df: DataFrame, max_failure_rate: float = MAX_HOST_FAILURE_RATE
) -> DataFrame:
    """Aggregate ``apply_rules`` output by ``domain`` into counts, a failure rate and a block flag.

    A domain is blocked if its posterior mean failure rate exceeds ``max_failure_rate`` and is more
    than two posterior standard deviations above the prior mean.
    """
    n_failed = F.count_if(F.size("failed_rules") > 0).alias("n_failed")
    by_domain = rule_results_df.filter("domain IS NOT NULL").groupBy("domain")
    hosts_df = keep(by_domain.agg(F.count("*").alias("n_docs"), n_failed))
    prior = fit_prior(hosts_df)
    posterior_strength = F.col("n_docs") + prior.strength
    rate = (F.col("n_failed") + prior.mean * prior.strength) / posterior_strength
    stddev = F.sqrt(rate * (1 - rate) / (posterior_strength + 1))
    is_blocked = (rate > max_failure_rate) & (rate - 2 * stddev > prior.mean)
    return hosts_df.withColumns({"host_failure_rate": rate, "host_blocked": is_blocked})


def evaluate_documents(
    docs_df: DataFrame, max_failure_rate: float = MAX_HOST_FAILURE_RATE
) -> DataFrame:
    """Return the output of ``apply_rules`` with ``doc_id``, host-level results and ``kept``.

    A document is kept if it passes every rule and its domain is not blocked. Null or empty text
    fails ``too_short``. A document without a source has no host and is evaluated on the rules
    alone. Every row is evaluated and counted, including rows with null or duplicate ids. Empty
    input returns an empty result.
    """
    rule_results_df = keep(apply_rules(docs_df))
    hosts_df = evaluate_hosts(rule_results_df, max_failure_rate).drop(
        "n_docs", "n_failed"
    )
    # Both sides are materialized, so Spark broadcasts the hosts table if it is small and otherwise
    # splits the skewed partitions of large hosts.
    evaluated_df = rule_results_df.join(hosts_df, "domain", "left").fillna(
        {"host_blocked": False}
    )
    should_keep = (F.size("failed_rules") == 0) & ~F.col("host_blocked")
    return evaluated_df.select("row_key.doc_id", "*", should_keep.alias("kept"))


def drop_low_quality(
    docs_df: DataFrame, max_failure_rate: float = MAX_HOST_FAILURE_RATE
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, with all input columns."""
    evaluated_df = evaluate_documents(docs_df, max_failure_rate)
    # Force a sort-merge join: the rejected rows grow with the corpus and must not be broadcast.
    rejected_df = keep(
        evaluated_df.filter("NOT kept").select("row_key", "domain")
    ).hint("merge")
    same_domain = extract_domain(docs_df["source"].cast("string")).eqNullSafe(
        rejected_df["domain"]
    )
    return docs_df.join(
        rejected_df,
        (row_key(docs_df) == rejected_df["row_key"]) & same_domain,
        "left_anti",
    )
