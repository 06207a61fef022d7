import random
from collections import Counter
from itertools import combinations, pairwise

from hearthcast.llm import jaccard_join
from hearthcast.llm.components import merge_components
from hearthcast.llm.jaccard_join import find_components, build_similarity_graph
from hearthcast.llm.jobs import near_copy_components
from hearthcast.llm.shingles import SimilarityConfig
from hearthcast.llm.storage import scratch_space
from hearthcast.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    collect_row_counts,
    create_documents_df,
    lower,
    generate_text,
    read_stored_rows,
    split_words,
)

COLUMNS = ["doc_id", "n_shingles", "component_id"]


def get_shingles(text: str | None, width: int = 5) -> frozenset:
    words = tuple(split_words(lower(text)))
    return frozenset(
        words[i : i + width] for i in range(max(len(words) - width, 0) + 1)
    ) - {()}


def meets_jaccard_threshold(a: frozenset, b: frozenset, percent: int) -> bool:
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= percent * (len(a) + len(b) - overlap)


def reference_components(rows) -> Counter:
    ids = [row[0] for row in rows]
    shingle_sets = [get_shingles(row[1]) for row in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], 75
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    min_id_by_label = {}
    for doc_id, label in sorted(
        row for row in zip(ids, labels, strict=True) if row[0] is not None
    ):
        min_id_by_label.setdefault(label, doc_id)
    return Counter(
        zip(ids, map(len, shingle_sets), map(min_id_by_label.get, labels), strict=True)
    )


def make_near_duplicate_rows() -> list[tuple[int, str]]:
    """Generate near-duplicates around the threshold, chains, templated and very short texts."""
    rng, texts = random.Random(1), []
    for cluster in range(4):
        variants = [generate_text(cluster, 40 + 25 * cluster).split()]
        for _ in range(60):
            words = list(rng.choice(variants))
            i = rng.randrange(len(words))
            words[i : i + rng.randrange(3)] = generate_text(
                rng.randrange(9), rng.randrange(3)
            ).split()
            variants.append(words)
        texts += [" ".join(words) for words in rng.sample(variants, 35)]
    chain_words = generate_text("sliding", 200).split()
    texts += [" ".join(chain_words[i : i + 32]) for i in [*range(0, 100, 4), 101, 105]]
    texts += [
        f"{generate_text('template', 34)} {generate_text(n, 1 + n % 8)}"
        for n in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(16))) for _ in range(120)]
    texts += [text.upper() for text in texts[::9]]
    return list(zip(rng.sample(range(10_000), len(texts)), texts, strict=True))


def test_components_match_brute_force(spark, corpus):
    actual = collect_row_counts(near_copy_components(spark, corpus), *COLUMNS)
    assert actual == reference_components(read_stored_rows(corpus))


def test_clusters_near_threshold_across_chunks_and_blocks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_BLOCK_GROUPS", 3)
    components_df = find_components(
        create_documents_df(spark, make_near_duplicate_rows()), chunk_size=2000
    )
    assert collect_row_counts(components_df, *COLUMNS) == reference_components(
        make_near_duplicate_rows()
    )


def test_similarity_graph_has_all_edges_between_distinct_shingle_sets(spark):
    class_ids, membership = {}, Counter()
    for doc_id, text in sorted(make_near_duplicate_rows()):
        shingles = get_shingles(text, 3)
        membership[
            doc_id, class_ids.setdefault(shingles, doc_id) if shingles else doc_id
        ] += 1
    edges = [
        (a, b)
        for a, b in combinations(class_ids, 2)
        if meets_jaccard_threshold(a, b, 80)
    ]

    graph = build_similarity_graph(
        create_documents_df(spark, make_near_duplicate_rows()),
        SimilarityConfig(width=3, percent=80),
    )
    assert collect_row_counts(graph.membership, "*") == membership
    assert collect_row_counts(graph.pairs, "*") == Counter(
        (class_ids[a], class_ids[b], len(a & b) / len(a | b)) for a, b in edges
    )


def test_verified_pair_count_is_linear_in_cluster_size(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard_join._JaccardJoin.verify

    def verify_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "verify", verify_spy)
    words = generate_text("family", 150).split()
    rows = [
        (n, " ".join([*words[: n % 150], str(n), *words[n % 150 :]]))
        for n in range(1500)
    ]
    assert collect_row_counts(
        find_components(create_documents_df(spark, rows)), "component_id"
    ) == {(0,): 1500}
    assert sum(pair_counts) < 3 * len(rows)


def test_long_randomly_ordered_chain_merges_into_one_component(spark):
    chain = random.Random(0).sample(range(5, 45), 40)
    edges_df = create_small_dataframe(
        spark, [*pairwise(chain), (1, 0), (0, 1), (3, 3)], "a long, b long"
    )
    with scratch_space(spark) as scratch:
        merged_df = merge_components(
            spark.range(45).toDF("component"), edges_df, scratch
        )
        assert collect_row_counts(merged_df, "component") == {
            (0,): 2,
            (2,): 1,
            (3,): 1,
            (4,): 1,
            (5,): 40,
        }
