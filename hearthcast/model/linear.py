"""Least squares from moments. Spark aggregates the data and the driver solves a small system."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, groupby
from operator import itemgetter
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Eigenvalues of the scaled Gram matrix below this threshold are treated as rounding error.
_RANK_TOLERANCE = 1e-10

# Fraction of a feature's raw magnitude added to its variation, so constants get a nonzero scale.
_MIN_MAGNITUDE_RATIO = 1e-8


def pairwise_aggregates(columns: Sequence[str], agg_template: str) -> Column:
    """Build an array with a SQL aggregate, such as ``sum({} * {})``, for each column pair."""
    pairs = combinations_with_replacement(columns, 2)
    return F.expr(f"array({', '.join(agg_template.format(a, b) for a, b in pairs)})")


def to_symmetric_matrix(pairwise_values: Sequence[float], size: int) -> np.ndarray:
    """Expand a ``pairwise_aggregates`` result into a symmetric matrix."""
    matrix = np.empty((size, size))
    upper = np.triu_indices(size)
    matrix[upper] = matrix.T[upper] = pairwise_values
    return matrix


def input_scales(variation: np.ndarray, magnitude: np.ndarray) -> np.ndarray:
    """Compute feature normalisation scales from centred and raw second moments."""
    scales = np.sqrt(variation + _MIN_MAGNITUDE_RATIO * magnitude)
    return np.where(scales > 0, scales, 1.0)


def solve_normal_equations(
    gram: np.ndarray, scales: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Regress the last variable on the others and return ``(coefficients, is_unique)``.

    ``gram`` holds the centred cross-products. If the system is rank-deficient, return the
    minimum-norm solution in units of ``scales``.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram[:-1, :-1] / np.outer(scales, scales)
    )
    is_nonzero = eigenvalues > _RANK_TOLERANCE
    eigen_coefs = (
        eigenvectors[:, is_nonzero].T
        @ (gram[:-1, -1] / scales)
        / eigenvalues[is_nonzero]
    )
    return eigenvectors[:, is_nonzero] @ eigen_coefs / scales, bool(is_nonzero.all())


@dataclass(frozen=True)
class LinearFit:
    intercept: float
    coefficients: np.ndarray
    is_unique: bool = True

    def prediction(self, columns: Sequence[str]) -> Column:
        terms = zip(columns, self.coefficients.tolist(), strict=True)
        return sum(
            (F.col(column) * weight for column, weight in terms), F.lit(self.intercept)
        )


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariances of the features and target (ordered last)."""

    n_rows: int
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def by_group(
        cls, df: DataFrame, group_key: Column, columns: Sequence[str]
    ) -> dict[Any, "Moments"]:
        """Compute per-group moments in a single pass, sorted by key.

        ``group_key`` must have low cardinality, and ``df`` must contain no nulls.
        """
        # Emit one row per column: a single row with all pairs is too wide for Spark codegen.
        stats_df = (
            df.select(
                group_key.alias("_group"), *columns, F.posexplode(F.array(*columns))
            )
            .groupBy("_group", "pos")
            .agg(
                F.count("*"),
                F.avg("col"),
                F.array(*(F.covar_pop("col", c) for c in columns)),
            )
        )
        moments = {}
        for key, column_stats in groupby(
            sorted(stats_df.collect()), key=itemgetter("_group")
        ):
            *_, counts, means, covariances = zip(*column_stats, strict=True)
            moments[key] = cls(counts[0], np.array(means), np.array(covariances))
        return moments

    def __add__(self, other: "Moments") -> "Moments":
        """Return the moments of the two datasets combined."""
        n_rows = self.n_rows + other.n_rows
        weight = other.n_rows / n_rows
        delta = other.means - self.means
        within = (1 - weight) * self.covariances + weight * other.covariances
        between = weight * (1 - weight) * np.outer(delta, delta)
        return Moments(n_rows, self.means + weight * delta, within + between)

    def fit(self) -> LinearFit:
        """Fit ordinary least squares with an intercept."""
        scales = input_scales(self.covariances.diagonal()[:-1], self.means[:-1] ** 2)
        coefficients, is_unique = solve_normal_equations(self.covariances, scales)
        intercept = self.means[-1] - coefficients @ self.means[:-1]
        return LinearFit(float(intercept), coefficients, is_unique)

    def mean_only(self) -> LinearFit:
        """Return the intercept-only baseline, which always predicts the target mean."""
        return LinearFit(float(self.means[-1]), np.zeros(len(self.means) - 1))

    def errors(self, fit: LinearFit) -> tuple[float, float]:
        """Return the mean squared error and bias of ``fit`` on this dataset."""
        weights = np.append(fit.coefficients, -1)
        bias = fit.intercept + weights @ self.means
        return float(max(weights @ self.covariances @ weights, 0) + bias**2), float(
            bias
        )


def fit_with_standard_errors(
    df: DataFrame, features: Sequence[str], target: str, cluster: str
) -> dict[str, tuple[float, float, float]]:
    """Return each feature's OLS coefficient with its classical and cluster-robust standard errors.

    Cluster-robust errors use the sandwich estimator of Liang and Zeger, "Longitudinal data analysis
    using generalized linear models", Biometrika 1986, with the standard small-sample correction.
    ``df`` is scanned twice. The result is empty if the coefficients or errors cannot be estimated.
    """
    moments = Moments.by_group(df, F.lit("all"), [*features, target]).get("all")
    if moments is None or not (fit := moments.fit()).is_unique:
        return {}

    residual = F.col(target) - fit.prediction(features)
    feature_means = zip(features, moments.means[:-1].tolist(), strict=True)
    scores = df.groupBy(cluster).agg(
        *(
            F.sum((F.col(column) - mean) * residual).alias(column)
            for column, mean in feature_means
        )
    )
    n_clusters, score_products = scores.agg(
        F.count("*"), pairwise_aggregates(features, "sum({} * {})")
    ).head()
    n_rows = moments.n_rows
    residual_dof = moments.n_rows - len(features) - 1
    if n_clusters < 2 or residual_dof < 1:
        return {}

    gram_inv = np.linalg.inv(n_rows * moments.covariances[:-1, :-1])
    classical_cov = gram_inv * moments.errors(fit)[0] * n_rows / residual_dof
    correction = n_clusters / (n_clusters - 1) * (n_rows - 1) / residual_dof
    robust_cov = (
        correction
        * gram_inv
        @ to_symmetric_matrix(score_products, len(features))
        @ gram_inv
    )
    std_errors = np.sqrt([classical_cov.diagonal(), robust_cov.diagonal()])
    estimates = np.column_stack([fit.coefficients, *std_errors])
    return dict(zip(features, map(tuple, estimates.tolist()), strict=True))
