import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthcast.functions import csv_fields, keys, months, numbers, statistics
from hearthcast.sources.tables import create_small_dataframe
from tests.builders import NAN, make_issued_at


def evaluate(spark, expression, schema: str, *rows) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in create_small_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_fips_is_zero_padded_without_truncation(spark):
    fips_col = keys.format_fips(keys.fips_key("state", "county"))
    codes = (1, 1), (107, 23), (1, None), (2**62, 1)
    actual = evaluate(spark, fips_col, "state long, county long", *codes)
    assert actual == ["01001", "107023", None, None]


def test_event_total_is_truncated_after_summing(spark):
    counts = (0.6, 0.6), (-0.6, -0.6), (None, None), (NAN, 2.9)
    total_col = numbers.truncated_sum(["a", "b"])
    assert evaluate(spark, total_col, "a double, b double", *counts) == [1, -1, 0, 2]


def test_percent_change_is_null_for_invalid_inputs(spark):
    change_col = numbers.percent_change(F.col("now"), F.col("before"))
    pairs = (110, 100), (0, 120), (5, 0), (5, -0.0), (5, None), (NAN, 5)
    assert evaluate(spark, change_col, "now double, before double", *pairs) == [
        10,
        -100,
        *[None] * 4,
    ]


def test_month_arithmetic_crosses_year_boundary(spark):
    month_end_col = months.month_end(months.month_index() + 2)
    assert evaluate(spark, month_end_col, "year int, month int", (1999, 12)) == [
        date(2000, 2, 29)
    ]


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    dates = evaluate(
        spark,
        months.to_utc_date("at"),
        "at timestamp",
        make_issued_at(23.9),
        make_issued_at(24),
    )
    assert dates == [date(2025, 12, 30), date(2025, 12, 31)]


_FIELD_TEXT = st.text(alphabet='ab1é,"\\ ', max_size=6)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.lists(_FIELD_TEXT, min_size=1, max_size=5), min_size=20, max_size=40)
)
def test_csv_fields_round_trip(spark, records):
    lines = []
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(records)
        lines += buffer.getvalue().splitlines()
    parsed = evaluate(
        spark, csv_fields.split_fields(F.col("line")), "line string", *lines
    )
    assert parsed == [[field.strip(" ") for field in record] for record in records] * 2


def test_numeric_parsing_accepts_only_well_formed_finite_numbers(spark):
    # Synthetic field values, most of which a plain cast would accept.
    raw_values = (
        "007",
        "-3",
        "2.50",
        "1e2",
        "4d",
        "0x10",
        "Infinity",
        "1e999",
        "-1e999",
        "7\t",
        "9" * 19,
    )
    integer_col = csv_fields.parse_integer(F.col("x"))
    decimal_col = csv_fields.decimal_number(F.col("x"))
    finite_col = F.when(~csv_fields.any_non_finite(F.array(decimal_col)), decimal_col)
    assert evaluate(spark, integer_col, "x string", *raw_values) == [7, -3, *[None] * 9]
    assert evaluate(spark, finite_col, "x string", *raw_values) == [
        7,
        -3,
        2.5,
        100,
        *[None] * 6,
        1e19,
    ]


def test_non_finite_check_ignores_missing_values(spark):
    has_non_finite = csv_fields.any_non_finite(
        F.transform("fields", csv_fields.decimal_number)
    )
    field_arrays = ["", "NA", "NaN"], ["1", "NA"], ["1", "NA", "nan"]
    assert evaluate(spark, has_non_finite, "fields array<string>", *field_arrays) == [
        False,
        False,
        True,
    ]


def test_error_metrics(spark):
    metric_names = "bias", "mse", "rmse", "mae", "r2"
    metrics_col = F.array(
        *statistics.error_metrics(F.col("guess"), F.col("truth"), *metric_names)
    )
    (actual,) = evaluate(
        spark, metrics_col, "guess double, truth double", (2, 1), (2, 5), (9, None)
    )
    assert actual == pytest.approx([-1, 5, 5**0.5, 2, 1 - 5 / 4])


def test_scaling_uses_population_stddev(spark):
    (scaling_params,) = evaluate(
        spark, statistics.center_and_scale("x"), "x double", 1, 2, 10, 40
    )
    assert tuple(scaling_params) == pytest.approx((13.25, 15.833114))


def test_detects_constant_column_despite_rounding_error(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "double(id) AS x", "0.1D AS constant"
    )
    x_col = F.col("x")
    constant_col = F.col("constant")
    stats_df = df.agg(
        statistics.correlation(x_col, constant_col),
        *statistics.error_metrics(x_col, constant_col, "r2"),
        statistics.center_and_scale(constant_col),
    )
    assert tuple(stats_df.head()) == (None, None, (0.1, 1.0))
