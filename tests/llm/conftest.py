import pytest

from tests.llm.corpora import create_documents_df, make_edge_case_rows


def _write_corpus(spark, tmp_path_factory, rows) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    create_documents_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    return corpus_dir


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    return _write_corpus(spark, tmp_path_factory, make_edge_case_rows())


@pytest.fixture(scope="session")
def no_corpus(spark, tmp_path_factory) -> str:
    return _write_corpus(spark, tmp_path_factory, [])


@pytest.fixture(params=["odd_corpus", "no_corpus", "sample"])
def corpus(request) -> str:
    """Parametrize a test over the edge-case, empty and generated corpus directories."""
    return request.getfixturevalue(request.param)
