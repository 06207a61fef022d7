"""Closed-form least squares with two-way (county and month) fixed effects.

Demeaning by county absorbs the county effects, regardless of the number of counties. The remaining
system is small, with one unknown per calendar month and one per feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.functions.months import month_index
from hearthcast.model.linear import (
    input_scales,
    pairwise_aggregates,
    solve_normal_equations,
    to_symmetric_matrix,
)
from hearthcast.model.shards import sum_over_batches
from hearthcast.sources.tables import cached


@dataclass(frozen=True)
class FixedEffects:
    n_rows: int
    n_counties: int
    n_periods: int
    effects: list[float | None]  # None if the coefficients are not identified
    rmse: float | None


def _demean_by_county(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Subtract county means. ``raw_`` columns hold the squared original features for scaling."""
    county_window = Window.partitionBy("fips")
    return df.select(
        "fips",
        month_index().alias("period"),
        *(
            (F.col(c) - F.avg(c).over(county_window)).alias(c)
            for c in [*features, target]
        ),
        *((F.col(c) * F.col(c)).alias(f"raw_{c}") for c in features),
    )


def _overlap_in_batch(periods: np.ndarray, counties: pa.RecordBatch) -> np.ndarray:
    period_lists = counties["periods"]
    incidence = np.zeros((len(period_lists), len(periods)))
    incidence[
        period_lists.value_parent_indices(),
        periods.searchsorted(period_lists.flatten()),
    ] = 1
    return incidence.T @ (incidence / incidence.sum(1, keepdims=True))


def _period_overlap(demeaned_df: DataFrame, periods: np.ndarray) -> np.ndarray:
    """Compute the period co-occurrence matrix, weighting each county by its inverse row count."""
    # collect_list is bounded: each county has at most one entry per calendar month.
    counties = demeaned_df.groupBy("fips").agg(
        F.collect_list("period").alias("periods")
    )
    n_partitions = counties.rdd.getNumPartitions()
    overlap = sum_over_batches(
        counties, partial(_overlap_in_batch, periods), n_partitions
    )
    return overlap.reshape(len(periods), -1)


def fit_fixed_effects(
    df: DataFrame, features: Sequence[str], target: str
) -> FixedEffects:
    """Fit the model. ``df`` must be unique on (fips, year, month) and contain no nulls."""
    columns = [*features, target]
    with cached(_demean_by_county(df, features, target)) as demeaned_df:
        by_period = demeaned_df.groupBy("period").agg(
            F.count("*"),
            F.array(*map(F.sum, columns)),
            pairwise_aggregates(columns, "sum({} * {})"),
            F.array(*(F.sum(f"raw_{column}") for column in features)),
        )
        totals = sorted(by_period.collect())
        if not totals:
            return FixedEffects(0, 0, 0, [None] * len(features), None)
        periods, counts, sums, products, magnitudes = map(
            np.array, zip(*totals, strict=True)
        )
        overlap = _period_overlap(demeaned_df, periods)

    within = to_symmetric_matrix(products.sum(0), len(columns))
    # Period effects are identified only up to an additive constant, hence the pseudo-inverse.
    inverse = np.linalg.pinv(np.diag(counts) - overlap, rtol=1e-12, hermitian=True)
    gram = within - sums.T @ inverse @ sums
    effects, is_unique = solve_normal_equations(
        gram, input_scales(within.diagonal()[:-1], magnitudes.sum(0))
    )
    squared_error = max(gram[-1, -1] - effects @ gram[:-1, -1], 0)
    return FixedEffects(
        n_rows=int(counts.sum()),
        # Each county contributes exactly 1 to the trace.
        n_counties=round(overlap.trace()),
        n_periods=len(periods),
        effects=effects.tolist() if is_unique else [None] * len(features),
        rmse=float(np.sqrt(squared_error / counts.sum())),
    )
