import csv
import gzip
import json
import math
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from hearthcast.sources import files
from hearthcast.sources.catalog import column_name, read_source
from hearthcast.sources.panel_files import read_panel_csv
from hearthcast.sources.schemas import PANEL_SCHEMA, SCHEMAS, SchemaError
from hearthcast.sources.tables import materialize
from tests.builders import make_readings, make_source_table
from tests.comparison import assert_same_rows, collect_sorted_tuples

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)
RAIN_HEADER = "fips,date,year,month,precip_inches\n"


def to_source_header(column: str) -> str:
    return column[2:].replace("_", "-") if column.startswith("v_") else column.upper()


def to_source_value(value: object) -> object:
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def test_home_values_schema_has_expected_month_columns():
    month_columns = SCHEMAS["home_values"].names[9:]
    assert (len(month_columns), month_columns[1], month_columns[-1]) == (
        310,
        "v_2000_02_29",
        "v_2025_10_31",
    )


def test_normalizes_source_headers_to_column_names():
    headers = ["STCOFIPS", "2000-01-31", "Field Name", "Type", "Version Date", "Start"]
    expected = [
        "stcofips",
        "v_2000_01_31",
        "field_name",
        "field_type",
        "version_date",
        "start_",
    ]
    assert list(map(column_name, headers)) == expected


def test_parses_csv_keys_with_leading_zeros(spark, tmp_path):
    (tmp_path / "precipitation.csv").write_text(RAIN_HEADER + "01001,,2000,02,\n")
    df = read_source(spark, str(tmp_path), "precipitation")
    assert collect_sorted_tuples(df, "fips", "month", "precip_inches") == [
        (1001, 2, None)
    ]


def test_resolves_source_path_from_manifest(spark, tmp_path):
    (tmp_path / "weather").mkdir()
    (tmp_path / "weather" / "Rain_by_County.CSV").write_text(
        RAIN_HEADER + "1001,,2000,2,0.5\n"
    )
    manifest = {"precipitation": "weather/Rain_by_County.CSV"}
    (tmp_path / "sources.json").write_text(json.dumps(manifest))
    df = read_source(spark, str(tmp_path), "precipitation")
    assert collect_sorted_tuples(df, "fips", "precip_inches") == [(1001, 0.5)]


def test_reads_compressed_file_from_manifest(spark, tmp_path):
    (tmp_path / "rain.csv.gz").write_bytes(
        gzip.compress(f"{RAIN_HEADER}1,,2000,2,0.5\n".encode())
    )
    (tmp_path / "sources.json").write_text(json.dumps({"precipitation": "rain.csv.gz"}))
    assert collect_sorted_tuples(
        read_source(spark, str(tmp_path), "precipitation"), "precip_inches"
    ) == [(0.5,)]


def test_trusted_csv_read_fails_on_non_numeric_value(spark, tmp_path):
    # Synthetic corrupt record.
    (tmp_path / "precipitation.csv").write_text(RAIN_HEADER + "1,,2000,2,wet\n")
    with pytest.raises(SPARK_EXCEPTIONS):
        read_source(spark, str(tmp_path), "precipitation").collect()


def test_schema_error_lists_missing_columns(spark, tmp_path):
    table = make_source_table("precipitation", []).drop_columns(
        ["month", "precip_inches"]
    )
    pq.write_table(table, tmp_path / "precipitation.parquet")
    with pytest.raises(
        SchemaError, match="precipitation lacks .*: month, precip_inches"
    ):
        read_source(spark, str(tmp_path), "precipitation")


def test_upcasts_narrower_parquet_types(spark, tmp_path):
    table = make_source_table(
        "precipitation", make_readings("precip_inches", (1001, 2000, 1, 2.5))
    )
    int32_table = table.set_column(0, "fips", table["fips"].cast(pa.int32()))
    pq.write_table(int32_table, tmp_path / "precipitation.parquet")
    assert_same_rows(read_source(spark, str(tmp_path), "precipitation"), table)


def test_rejects_panel_csv_with_missing_column(spark, tmp_path):
    incomplete_header = [name for name in PANEL_SCHEMA.names if name != "total_events"]
    (tmp_path / "b.csv").write_text(",".join(incomplete_header) + "\n")
    with pytest.raises(SchemaError, match="total_events"):
        read_panel_csv(spark, str(tmp_path))

    (tmp_path / "a.csv").write_text(
        ",".join(PANEL_SCHEMA.names) + "\n1,2000,1,,,,,,,,0.5\n"
    )
    with pytest.raises(SPARK_EXCEPTIONS):
        read_panel_csv(spark, str(tmp_path)).select("price_change").collect()


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = files.get_shared_folder(spark).removeprefix("file:")
    materialized_files = materialize(spark.range(3)).inputFiles()
    assert materialized_files and all(
        Path(f.removeprefix("file://")).is_relative_to(shared_folder)
        for f in materialized_files
    )


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
