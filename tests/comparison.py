"""Compare a job's output with its reference SQL query, run in DuckDB on the same files."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from hearthcast.definitions import load_sql_definition
from hearthcast.sources.schemas import SCHEMAS

TOLERANCE = 1e-9


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                scan = f"read_parquet('{pattern}', can_have_nan = true)"
                connection.execute(f"CREATE VIEW {name} AS FROM {scan}")
        return connection.sql(query).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    return run_sql(data_dir, load_sql_definition(name))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list<{dtype.value_type}>"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_rows(table: pa.Table) -> pd.DataFrame:
    """Sort rows by non-float columns, then by rounded float columns, ignoring list columns."""
    pdf = table.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
    dtypes = {
        field.name: field.type
        for field in table.schema
        if not pa.types.is_list(field.type)
    }
    float_columns = [
        name for name, dtype in dtypes.items() if pa.types.is_floating(dtype)
    ]
    sort_keys = pd.concat(
        [
            pdf[[n for n in dtypes if n not in float_columns]],
            pdf[float_columns].round(6),
        ],
        axis=1,
    )
    return pdf.loc[sort_keys.sort_values(list(sort_keys.columns)).index].reset_index(
        drop=True
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Null and NaN are distinct."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    left = _sort_rows(actual)
    right = _sort_rows(expected)
    for field in actual.schema:
        name = field.name
        assert actual[name].null_count == expected[name].null_count, f"nulls in {name}"
        if pa.types.is_floating(field.type):
            pd.testing.assert_series_equal(
                left[name], right[name], rtol=TOLERANCE, atol=TOLERANCE
            )
        else:
            pd.testing.assert_series_equal(left[name], right[name], check_exact=True)


def get_reference_pandas_df(data_dir: str, name: str) -> pd.DataFrame:
    return run_reference_query(data_dir, name).to_pandas()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of a small DataFrame as sorted tuples, with nulls first."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_rows_approx_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows, sorted by all columns, match ``expected`` within ``TOLERANCE``."""
    actual = collect_sorted_tuples(df, *df.columns)
    assert actual == [pytest.approx(row, abs=TOLERANCE) for row in expected], actual
