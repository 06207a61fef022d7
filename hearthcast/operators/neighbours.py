"""Approximate nearest neighbour search with roughly constant cost per point.

Uses a two-level inverted file (IVF) index. Sampled pivots partition the space into cells of a fixed
mean size, and each query probes the cells of its nearest pivots. To avoid scanning every pivot, the
pivots are grouped into regions, and each query probes only the nearest regions. See Jégou, Douze
and Schmid, "Product quantization for nearest neighbor search", 2011.
"""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.sources.tables import materialize

# Mean cell size, and the number of cells and regions probed per query.
POINTS_PER_CELL = 128
CELL_PROBES = 12
REGION_PROBES = 6

# Caps the size of the broadcast, which holds one vector per region.
MAX_REGIONS = 50_000

# Maximum number of queries, and of members, that one task compares for a cell.
TILE_ROWS = 20_000

_CHUNK_ROWS = 256


def _chunk_vectors(vectors: pd.Series) -> list[np.ndarray]:
    """Split vectors into chunks small enough for their distance matrices to fit in memory."""
    return np.array_split(np.stack(vectors), math.ceil(len(vectors) / _CHUNK_ROWS))


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def _knn_in_tile(queries: pd.DataFrame, members: pd.DataFrame, k: int) -> pd.DataFrame:
    if queries.empty or members.empty:
        return pd.DataFrame()
    members = members.sort_values("id")
    member_ids = members["id"].to_numpy()
    candidates = np.stack(members["vector"])
    n_nearest = min(k, len(members))
    neighbour_ids, distances = [], []
    for chunk in _chunk_vectors(queries["vector"]):
        nearest = _squared_distances(chunk, candidates).argpartition(n_nearest - 1)[
            :, :n_nearest
        ]
        neighbour_ids.append(member_ids[nearest])
        distances.append(np.linalg.norm(candidates[nearest] - chunk[:, None], axis=2))
    return pd.DataFrame(
        {
            "id": queries["id"].to_numpy().repeat(n_nearest),
            "neighbour": np.concatenate(neighbour_ids, axis=None),
            "distance": np.concatenate(distances, axis=None),
        }
    )


def _search_cells(
    queries: DataFrame, members: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Find each query's ``k`` nearest members in its probed cells, allowing self-matches.

    Skewed cells are salted into tiles, each pairing one bucket of queries with one of members.
    """

    def count_buckets(df: DataFrame, salt_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_rows).alias(f"n_{salt_col}s")
        )

    bucket_counts = materialize(
        count_buckets(queries, "visitor_part").join(
            count_buckets(members, "member_part"), "cell"
        )
    )

    def group_by_tile(df: DataFrame, salt_col: str, other_salt_col: str):
        return (
            df.join(bucket_counts, "cell")
            .selectExpr(
                "cell AS cell",
                "id AS id",
                "vector AS vector",
                f"pmod(xxhash64(id), n_{salt_col}s) AS {salt_col}",
                f"explode(sequence(0, n_{other_salt_col}s - 1)) AS {other_salt_col}",
            )
            .groupBy("cell", "visitor_part", "member_part")
        )

    pairs = (
        group_by_tile(queries, "visitor_part", "member_part")
        .cogroup(group_by_tile(members, "member_part", "visitor_part"))
        .applyInPandas(
            lambda left, right: _knn_in_tile(left, right, k),
            "id bigint, neighbour bigint, distance double",
        )
    )
    return _top_k_by_distance(pairs, k)


def _top_k_by_distance(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour")
    )
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k)


def _sample_distinct_points(points: DataFrame, modulus: int) -> DataFrame:
    """Hash-sample about ``1 / modulus`` of the points, deduplicated by vector.

    Non-empty input always yields at least one point.
    """
    is_sampled = (F.xxhash64("id", F.lit(modulus)) % modulus == 0) | (
        F.col("id") == points.agg(F.min("id")).scalar()
    )
    return points.where(is_sampled).groupBy("vector").agg(F.min("id").alias("id"))


class CellAssignments(NamedTuple):
    """Points keyed by ``cell``: ``members`` are indexed in it, and ``visits`` are its queries."""

    members: DataFrame
    visits: DataFrame


def assign_cells(
    points: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> CellAssignments:
    pivots = materialize(_sample_distinct_points(points, POINTS_PER_CELL))
    n_pivots = pivots.count()
    sample = _sample_distinct_points(
        pivots, max(math.isqrt(n_pivots), n_pivots // MAX_REGIONS, 1)
    )
    centres = np.array(
        [row.vector for row in sample.orderBy("id").limit(MAX_REGIONS).collect()]
    )
    centres_bc = points.sparkSession.sparkContext.broadcast(centres)

    def assign_regions(df: DataFrame, n_regions: int) -> DataFrame:
        @F.pandas_udf("array<bigint>")
        def find_nearest_regions(vectors: pd.Series) -> pd.Series:
            distances = (
                _squared_distances(chunk, centres_bc.value)
                for chunk in _chunk_vectors(vectors)
            )
            nearest = [matrix.argsort()[:, :n_regions].copy() for matrix in distances]
            return pd.Series(list(np.concatenate(nearest)))

        assigned_df = materialize(df.withColumn("cell", find_nearest_regions("vector")))
        return assigned_df.withColumn("cell", F.explode("cell"))

    # Regions and cells are never empty, so k + 1 probes are enough to find k other points.
    queries = assign_regions(points, max(REGION_PROBES, k + 1))
    probes = _search_cells(
        queries, assign_regions(pivots, 1), max(CELL_PROBES, k + 1), tile_rows
    )
    by_rank = F.sort_array(F.collect_list(F.struct("rank", "neighbour")))
    cells = probes.groupBy("id").agg(by_rank.neighbour.alias("cells"))
    assigned_df = materialize(points.join(cells, "id"))

    # Index only the first k + 1 duplicates of a vector; the rest can never rank in a top k.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = assigned_df.withColumn("copy_no", duplicate_rank).where(
        F.col("copy_no") <= k + 1
    )
    return CellAssignments(
        members=candidates.selectExpr("id", "vector", "cells[0] AS cell"),
        visits=assigned_df.selectExpr("id", "vector", "explode(cells) AS cell"),
    )


def find_nearest_neighbours(
    points: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Find each point's ``k`` approximate nearest neighbours, excluding itself.

    The result has columns ``id``, ``neighbour``, ``distance`` and ``rank``. Distances are exact and
    recall is close to 1. ``points`` must have a unique ``id`` and a standardised ``vector``, and is
    scanned several times.
    """
    members, queries = assign_cells(points, k, tile_rows)
    return _top_k_by_distance(
        _search_cells(queries, members, k + 1, tile_rows).where("id <> neighbour"), k
    )
