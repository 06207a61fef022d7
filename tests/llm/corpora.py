"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.definitions import load_sql_definition
from hearthcast.sources.tables import create_small_dataframe

# Column names the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "before bucket chunk copies count document domain keep_id kept key length name offset"
    " payload position row row_key size start value weight dotted.name"
).split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(str(seed))
    syllables = "ba de fi go hu ka le mi no pu".split()
    word_ids = (int(vocab_size ** rng.random()) + 9 for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows with nulls, empty and huge texts, ties and duplicates."""
    long_text = "\n".join(generate_text(("line", n), 12) for n in range(14_000))
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\v\f\r", "a"),
        (4, "One", "é"),
        (5, "ONE", "b"),
        (6, "Ça va ÉTÉ été 😀\x00 é\x1c x\r\n\n  <|endoftext|> 's", "B"),
        (7, long_text, "b"),
        (8, long_text + " more", "a"),
        (9, "x" * 20_000, "b"),
        *[(10, generate_text(10, 70), "a")] * 2,
        (11, generate_text("first", 60), None),
        (11, generate_text("second", 60), "b"),
        (None, generate_text(10, 70), "a"),
        (None, generate_text("nameless", 80), "b"),
        (None, None, None),
        (-(2**63), generate_text(12, 55), "a"),
        (2**63 - 1, generate_text(12, 55), "b"),
    ]


def add_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) rows and add the clashing columns."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    return add_clashing_columns(
        create_small_dataframe(
            spark, rows_with_source, "doc_id long, text string, source string"
        )
    )


def read_stored_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    columns = (
        ["doc_id", "text", "source"]
        if table_name == "documents"
        else ["page_id", "url", "html"]
    )
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").select(columns)
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def get_reference_result(data_dir: str, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return connection.sql(load_sql_definition(query_name)).to_arrow_table()
