from collections import Counter, defaultdict

import pytest

from hearthcast.llm.jobs import source_mix
from hearthcast.llm.mixing import (
    MixConfig,
    compute_copy_counts,
    assign_round_robin_weights,
    mix_documents,
)
from hearthcast.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    collect_row_counts,
    create_documents_df,
    read_stored_rows,
    split_words,
)


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while weights:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            s: 2 * sizes[s]
            for s, weight in weights.items()
            if weight * budget_per_weight > 2 * sizes[s]
        }
        targets |= capped or {
            source: weight * budget_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weights[source] for source in weights.keys() - targets.keys()
        }
    return targets


def create_weights_df(spark, **weights: float):
    return create_small_dataframe(
        spark, weights.items(), "source string, weight double"
    )


def test_sampled_source_sizes_approximate_targets(spark, corpus):
    expected = [
        (doc_id, source, len(split_words(text)))
        for doc_id, text, source in read_stored_rows(corpus)
    ]
    actual = source_mix(spark, corpus).collect()
    assert Counter((row.doc_id, row.source, row.size) for row in actual) == Counter(
        expected
    )

    rows_by_source = defaultdict(list)
    for row in actual:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        rows = rows_by_source[source]
        assert [(row.source_size, row.target) for row in rows] == [
            (sizes[source], pytest.approx(target))
        ] * len(rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        epochs = target // sizes[source]
        assert {row.copies for row in rows} <= {epochs, min(epochs + 1, 2)}


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark):
    sizes = {"a": 10, "b": 60, "c": 100, "d": 830, "silent": 0, "unweighted": 0}
    docs = create_documents_df(
        spark, [(n, "w " * sizes[source], source) for n, source in enumerate(sizes)]
    )
    weights_df = create_weights_df(spark, a=10, b=1, c=1, d=8, silent=5)
    actual = dict(
        compute_copy_counts(docs, weights_df).select("source", "target").collect()
    )
    expected = {
        "a": 20,
        "b": 120,
        "c": 1360 / 9,
        "d": 8 * 1360 / 9,
        "silent": 0,
        "unweighted": 0,
    }
    assert actual == pytest.approx(expected)


def test_sampling_favors_higher_quality_regardless_of_partitioning(spark, configure):
    docs = create_documents_df(
        spark, [(n, "clean" if n % 2 else "ju##") for n in range(4000)]
    )
    weights_df = create_weights_df(spark, web=1)
    config = MixConfig(scale=0.1)
    sampled = collect_row_counts(
        compute_copy_counts(docs, weights_df, config).filter("copies > 0"), "doc_id"
    )
    # A sampling key cutoff t selects 1 - exp(-t) of the clean documents and 1 - exp(-t / 4) of
    # the rest, giving expected counts of 316 and 84.
    assert sampled.total() == 400
    assert sum(doc_id % 2 for (doc_id,) in sampled) == pytest.approx(316, abs=25)

    configure("spark.sql.shuffle.partitions", "7")
    assert (
        collect_row_counts(
            mix_documents(docs.repartition(3), weights_df, config), "doc_id"
        )
        == sampled
    )


def test_upsampled_rows_preserve_all_columns(spark):
    docs = create_documents_df(
        spark, [(1, "a b", "x"), *((n, "c", None) for n in range(2, 10))]
    )
    mixed_df = mix_documents(docs, assign_round_robin_weights(docs, [3, 1]))
    assert mixed_df.columns == docs.columns
    assert collect_row_counts(mixed_df, "source", "copies") == {
        ("x", "extra"): 2,
        (None, "extra"): 11,
    }
