"""County similarity search and clustering on seasonal temperature and precipitation."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.operators.climate import PROFILE_SOURCES, build_climate_profiles
from hearthcast.operators.neighbours import find_nearest_neighbours
from hearthcast.session import run_concurrently
from hearthcast.sources import files
from hearthcast.sources.catalog import load_sources
from hearthcast.sources.tables import create_small_dataframe, write_table

N_ANALOGS = 5
N_ZONES = 6

# k-means converges to a local optimum, so run it with several seeds and keep the best model.
_N_KMEANS_RUNS = 4

_KMEANS_PARAMS = {
    "maxIter": 300,
    # One init step per additional zone finds six distinct centroids despite duplicate profiles.
    "initSteps": N_ZONES - 1,
    # The block solver fails if there are fewer distinct profiles than zones.
    "solver": "row",
}


def climate_analog_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each county's five nearest neighbours by climate, for use as comparable markets.

    Counties are compared on standardised mean temperature and precipitation per calendar month.
    The search is approximate (about 2,000 candidates per county), so it can occasionally miss a
    true nearest neighbour. Reported distances are exact.
    """
    points = build_climate_profiles(
        load_sources(spark, data_dir, PROFILE_SOURCES)
    ).toDF("id", "vector")
    return find_nearest_neighbours(points, N_ANALOGS).selectExpr(
        "id AS fips", "rank AS analog_rank", "neighbour AS analog_fips", "distance"
    )


def _assign_clusters(profiles: DataFrame) -> DataFrame:
    """Assign each profile a ``cluster`` using the k-means run with the lowest training cost."""
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = partial(KMeans, k=N_ZONES, predictionCol="cluster", **_KMEANS_PARAMS)
    fit_tasks = [
        partial(kmeans(seed=seed).fit, vectors) for seed in range(_N_KMEANS_RUNS)
    ]
    models = run_concurrently(profiles.sparkSession, fit_tasks)
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)


def climate_zones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster counties into six climate zones, numbered in order of their lowest FIPS code.

    Writes the centroids to ``zone_means``. ``distance`` is from a county's profile to its centroid.
    """
    profiles = build_climate_profiles(load_sources(spark, data_dir, PROFILE_SOURCES))
    if profiles.isEmpty():
        return create_small_dataframe(
            spark, [], "fips bigint, zone int, distance double"
        )
    counties = _assign_clusters(profiles)
    clusters = counties.groupBy("cluster").agg(
        F.min("fips").alias("least_fips"),
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean"),
    )
    sorted_clusters = sorted(clusters.collect(), key=lambda row: row.least_fips)
    zones = create_small_dataframe(
        spark,
        [
            (row.cluster, zone, row.mean)
            for zone, row in enumerate(sorted_clusters, start=1)
        ],
        "cluster int, zone int, mean array<double>",
    )
    folder = files.resolve_output_folder(spark, out_dir)
    write_table(zones.drop("cluster").coalesce(1), f"{folder}/zone_means")

    squared_diffs = F.zip_with("profile", "mean", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    county_zones = counties.join(F.broadcast(zones), "cluster")
    return county_zones.select("fips", "zone", distance.alias("distance"))
