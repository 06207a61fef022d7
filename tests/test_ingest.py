"""Ingestion tests. The malformed CSV data used here is synthetic."""

import pytest
from hearthcast.sources.lines import read_delivery
from tests.awkward import awkward_sources
from tests.builders import csv_lines


@pytest.fixture
def delivered_files(tmp_path, configure) -> str:
    """Write the edge-case delivery with mixed line endings and force multiple input splits."""
    configure("spark.sql.files.maxPartitionBytes", "30000")
    for line in awkward_sources()["csv_lines"]:
        path = tmp_path / "in" / line["file_name"].replace("/", ".csv/")
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a", encoding="utf-8", newline="") as file:
            file.write(line["line_text"] + ("\n" if line["line_id"] % 2 else "\r\n"))
    return str(tmp_path / "in")


def test_line_numbers_are_consecutive_across_input_splits(spark, delivered_files):
    actual = read_delivery(spark, delivered_files).orderBy("line_id").collect()
    expected = sorted(
        awkward_sources()["csv_lines"], key=lambda line: line["file_name"]
    )
    assert [row.line_id for row in actual] == list(range(1, len(expected) + 1))
    for column in ["source_name", "line_no", "line_text"]:
        assert [row[column] for row in actual] == [line[column] for line in expected]


def test_read_delivery_raises_on_empty_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="csv_lines"):
        read_delivery(spark, str(tmp_path))
