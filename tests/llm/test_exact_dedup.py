import hashlib
from collections import Counter, defaultdict
from itertools import product

from hearthcast.llm.exact_dedup import (
    drop_exact_duplicates,
    flag_exact_duplicates,
    assign_text_ids,
)
from hearthcast.llm.jobs import exact_copies
from tests.comparison import assert_same_rows, get_executed_plan
from tests.llm.corpora import (
    collect_row_counts,
    get_reference_result,
    create_documents_df,
    read_stored_rows,
)

COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def reference_exact_dedup(rows) -> list[tuple]:
    ids_by_text, flagged_rows = defaultdict(list), []
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        flagged_rows += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return flagged_rows


def test_exact_dedup_matches_brute_force(spark, corpus):
    actual = collect_row_counts(exact_copies(spark, corpus), *COLUMNS, "text_sha256")
    assert actual == Counter(reference_exact_dedup(read_stored_rows(corpus)))


def test_exact_dedup_matches_sql_definition(spark, larger_sample):
    expected = get_reference_result(larger_sample, "exact_copies")
    assert_same_rows(exact_copies(spark, larger_sample), expected)


def test_distinct_texts_with_shared_blocks_get_distinct_text_ids(spark, as_if_large):
    texts = ["".join(letters) for n in range(8) for letters in product("a\0", repeat=n)]
    texts += ["é", "é", "aé", "éa", *(f"{n:04}" for n in range(300))]
    rows = list(enumerate(texts + texts[::3] + ["a" * 7] * 400))
    flagged_df = flag_exact_duplicates(create_documents_df(spark, rows), block_bytes=2)
    assert collect_row_counts(flagged_df, *COLUMNS) == Counter(
        row[:4] for row in reference_exact_dedup(rows)
    )


def test_text_ids_do_not_depend_on_partitioning(spark, configure):
    docs = create_documents_df(spark, [(n, f"{n % 7}{n % 50:03}") for n in range(600)])
    expected = collect_row_counts(assign_text_ids(docs, block_bytes=2), "*")
    configure("spark.sql.shuffle.partitions", "3")
    assert (
        collect_row_counts(assign_text_ids(docs.repartition(5), block_bytes=2), "*")
        == expected
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = create_documents_df(
        spark, [(1, "a"), (2, "a"), (2, "a"), (3, None), (None, ""), (None, "b")]
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text", "kept") == Counter(
        [(2, "a", "extra"), (3, None, "extra"), (None, "b", "extra")]
    )


def test_joins_texts_to_duplicate_flags_with_one_shuffle_per_side(spark, as_if_large):
    plan = get_executed_plan(
        drop_exact_duplicates(create_documents_df(spark, [(1, "a"), (2, "a")]))
    )
    assert plan.count("Exchange hashpartitioning(row_key") == 2
    assert "hashpartitioning(cast" not in plan and "WindowGroupLimit" not in plan
