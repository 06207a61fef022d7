from collections import Counter

import pytest

import corpus_pipeline
from hearthcast.llm.jobs import PACKING_TOKENIZER
from hearthcast.llm.storage import keep
from tests.llm.corpora import collect_row_counts, create_documents_df, generate_text
from tests.llm.test_packing import get_sequence_lengths
from tests.llm.test_token_files import plain_ids


def test_each_stage_produces_expected_output(spark):
    texts = {
        1: generate_text(1, 100),
        3: generate_text(3, 100),
        5: generate_text(5, 100),
        6: generate_text(6, 100),
    }
    rows = [
        (1, texts[1], "a"),
        (3, texts[3], "a"),
        (5, texts[5], None),
        (6, texts[6], None),
    ]
    rows += [(0, texts[1], "a"), (4, texts[3] + " more", "a")]
    rows += [(7, "too short", "a"), (8, None, "a")]
    docs, ids_by_stage = create_documents_df(spark, rows), []
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        input_df, docs = docs, keep(stage(spark, docs, ""))
        assert docs.dtypes == input_df.dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage[:3] == [[0, 1, 3, 4, 5, 6], [1, 3, 4, 5, 6], [1, 3, 5, 6]]
    assert ids_by_stage[3] == [1, 1, 3, 3, 5, 6]

    pieces = packing_stage(spark, docs, "").collect()
    expected = Counter(
        plain_ids(texts[doc_id], PACKING_TOKENIZER, 0) for doc_id in ids_by_stage[3]
    )
    assert Counter(piece.ids for piece in pieces) == expected
    assert max(get_sequence_lengths(pieces)) <= 1024


def test_near_dedup_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text = generate_text(1, 60)
    other_text = generate_text(2, 60)
    rows = [(1, text), (1, text), (1, text + " a"), (None, text)]
    rows += [(None, other_text), (None, other_text + " b"), (2, None), (3, "")]
    deduplicated_df = corpus_pipeline.near_dedup(
        spark, create_documents_df(spark, rows), ""
    )
    assert collect_row_counts(deduplicated_df, "doc_id") == {
        (1,): 1,
        (None,): 1,
        (2,): 1,
        (3,): 1,
    }


@pytest.mark.parametrize(
    ("folder", "ids"),
    [("odd_corpus", {7, 10, 11, None, 2**63 - 1}), ("no_corpus", set())],
    indirect=["folder"],
)
def test_end_to_end_on_edge_case_and_empty_corpora(spark, folder, ids):
    assert {
        piece.doc_id for piece in corpus_pipeline.run(spark, folder).collect()
    } == ids
