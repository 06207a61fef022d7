"""Test generic operators against brute-force results, using low thresholds to cover every path."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hearthcast.operators.neighbours import find_nearest_neighbours, assign_cells
from hearthcast.operators.ordering import with_row_numbers
from hearthcast.operators.relational import get_latest_rows, lookup_join
from hearthcast.operators.sampling import exact_split, uniform_sample, with_random_draws
from hearthcast.sources.tables import create_small_dataframe
from tests.comparison import assert_same_rows, get_executed_plan, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_max_partition_size(df) -> int:
    return max(n for _, n in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.fixture
def skewed(spark):
    """Return a DataFrame split evenly between one hot key, null keys and unique keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(3000, numPartitions=8).selectExpr(key_expr, "1 AS part", "id")


@pytest.mark.parametrize("hot_key_rows", [1, 200, 10**6])
def test_lookup_join_matches_left_join(spark, skewed, hot_key_rows):
    lookup_df = spark.range(-2, 2000, 2).selectExpr(
        "nullif(id, -2) AS key", "1 AS part", "-id AS found"
    )
    joined_df = lookup_join(skewed, lookup_df, ["key", "part"], hot_key_rows)
    assert_same_rows(joined_df, skewed.join(lookup_df, ["key", "part"], "left"))


def test_lookup_join_avoids_partition_skew_from_hot_keys(spark, skewed):
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS found")
    assert get_max_partition_size(skewed.join(lookup_df, "key", "left")) >= 1000
    assert (
        get_max_partition_size(
            lookup_join(skewed, lookup_df, ["key"], hot_key_rows=200)
        )
        < 350
    )


def test_lookup_join_materializes_lookup_once_for_both_branches(spark, skewed):
    lookup_df = spark.range(3000).groupBy(F.col("id").alias("key")).count()
    assert "Aggregate" not in get_executed_plan(
        lookup_join(skewed, lookup_df, ["key"], hot_key_rows=200)
    )


def test_get_latest_rows_preserves_null_values(spark):
    df = create_small_dataframe(
        spark, [(1, 1, 5), (1, 2, None), (2, 1, 7)], "key int, age int, value int"
    )
    latest_df = get_latest_rows(df, ["key"], ["age"], F.count("*").alias("n"))
    assert collect_sorted_tuples(latest_df, "key", "value", "n") == [
        (1, None, 2),
        (2, 7, 1),
    ]


@pytest.mark.parametrize("group", [[], ["key"]])
def test_with_row_numbers_matches_window_functions(spark, group):
    df = spark.range(600).selectExpr(
        "IF(id % 3 = 0, id % 40, 17) AS key",
        "hash(id) AS place",
        "nullif(id % 5, 0) AS value",
    )
    numbered_df = with_row_numbers(
        df, ["place"], group, neighbours=["value"]
    ).withColumns({"previous": F.col("previous.value"), "next": F.col("next.value")})
    window = Window.partitionBy(*group).orderBy("place")
    expected_df = df.withColumns(
        {
            "row_no": F.row_number().over(window).cast("bigint"),
            "group_size": F.count("*").over(Window.partitionBy(*group)),
            "previous": F.lag("value").over(window),
            "next": F.lead("value").over(window),
        }
    )
    assert_same_rows(numbered_df, expected_df)


def test_duplicate_rows_get_independent_draws_across_partitions(spark):
    df = spark.range(3000).selectExpr("IF(id < 2000, NULL, id) AS value")
    draws_df = with_random_draws(df, seed=1, copies_per_task=70)
    assert_same_rows(draws_df, with_random_draws(df, seed=1))
    assert_same_rows(draws_df.select("value"), df)
    assert draws_df.select("_draw").distinct().count() == 3000
    assert get_max_partition_size(draws_df) < 1000


@pytest.mark.parametrize("n_rows", [0, 1, 5, 20_001])
def test_exact_split_returns_expected_row_counts(spark, n_rows):
    df = spark.range(n_rows).selectExpr("id % 3 AS value")
    split_counts = Counter(
        exact_split(df, Fraction(1, 5), seed=42).toArrow()["chosen"].to_pylist()
    )
    assert split_counts[True] == math.ceil(n_rows / 5)
    assert split_counts.total() == n_rows


def test_uniform_sample_returns_all_rows_when_size_exceeds_row_count(spark):
    df = create_small_dataframe(spark, [(1,), (1,), (None,)], "value int")
    assert_same_rows(uniform_sample(df, 10, seed=1), df)


@pytest.mark.parametrize(
    ("n_points", "tile_rows"), [(1, 10), (4, 10), (20, 10), (600, 15), (600, 10**4)]
)
def test_nearest_neighbours_match_brute_force(spark, n_points, tile_rows):
    vectors = np.random.default_rng(1).normal(size=(n_points, 4))
    vectors[: n_points // 3] = vectors[0]
    vectors[-1] += 30
    ids = random.Random(1).sample(range(n_points), n_points)
    rows = zip(ids, vectors[ids], strict=True)
    points_df = create_small_dataframe(spark, rows, "id long, vector array<double>")
    neighbours_pdf = (
        find_nearest_neighbours(points_df, 5, tile_rows)
        .orderBy("id", "rank")
        .toArrow()
        .to_pandas()
    )

    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert neighbours_pdf.distance.to_numpy() == pytest.approx(
        np.sort(distances)[:, 1:6].ravel()
    )
    assert neighbours_pdf.distance.to_numpy() == pytest.approx(
        distances[neighbours_pdf.id, neighbours_pdf.neighbour]
    )
    assert (neighbours_pdf.id != neighbours_pdf.neighbour).all()
    assert not neighbours_pdf.duplicated(["id", "neighbour"]).any()


def test_approximate_neighbours_have_high_recall_with_bounded_comparisons(spark):
    rng, n_points = np.random.default_rng(2), 20_000
    vectors = rng.normal(size=(n_points, 5)) @ rng.normal(size=(5, 24))
    vectors += rng.normal(0, 0.2, vectors.shape)
    points_df = create_small_dataframe(
        spark, enumerate(vectors), "id long, vector array<double>"
    )

    neighbours_pdf = (
        find_nearest_neighbours(points_df, 5)
        .orderBy("id", "rank")
        .toArrow()
        .to_pandas()
    )
    assert neighbours_pdf["rank"].tolist() == [1, 2, 3, 4, 5] * n_points
    distances = neighbours_pdf.distance.to_numpy()
    differences = vectors[neighbours_pdf.id] - vectors[neighbours_pdf.neighbour]
    assert np.allclose(distances, np.linalg.norm(differences, axis=1))
    exact_kth_distances = [
        np.sort(np.linalg.norm(vectors - vector, axis=1))[5] for vector in vectors[::20]
    ]
    assert (
        np.mean(
            distances.reshape(-1, 5)[::20].T <= np.array(exact_kth_distances) + 1e-9
        )
        >= 0.95
    )

    members_df, probes_df = assign_cells(points_df, 5)
    n_comparisons = (
        probes_df.join(members_df.groupBy("cell").count(), "cell")
        .agg(F.sum("count"))
        .head()[0]
    )
    assert n_comparisons / n_points < 2500
