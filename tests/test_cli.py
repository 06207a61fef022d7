import pytest
from hearthcast.cli import main
from tests.comparison import assert_same_rows, run_reference_query


def test_writes_report_to_named_subdirectory(spark, awkward, out_dir):
    main(["county_hazard_features", awkward, out_dir])
    output_df = spark.read.parquet(f"{out_dir}/county_hazard_features")
    assert_same_rows(output_df, run_reference_query(awkward, "county_hazard_features"))


def test_missing_input_exits_with_single_line_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["county_hazard_features", str(tmp_path)])
    (message,) = capsys.readouterr().err.splitlines()
    assert "holds no risk_counties.parquet" in message
