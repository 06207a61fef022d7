"""Aggregates that return null for undefined statistics instead of errors or rounding noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_constant(value: Column | str) -> Column:
    """Return true if a group has at least two distinct values.

    Variance is unreliable for this: floating-point error from merging partial aggregates can make
    it nonzero for a constant column.
    """
    return F.min(value) < F.max(value)


def complete_pairs(x: Column, y: Column) -> tuple[Column, Column]:
    """Return ``x`` and ``y``, each set to null where the other is null."""
    return F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over complete pairs, or null if either side is constant."""
    x, y = complete_pairs(x, y)
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        F.greatest(F.least(coefficient, F.lit(1.0)), F.lit(-1.0)),
    )


def error_metrics(
    prediction: Column, actual: Column, *metric_names: str, prefix: str = ""
) -> list[Column]:
    """Compute the requested metrics (bias, mse, rmse, mae, r2) over rows with an actual value."""
    residual = prediction - actual
    mse = F.avg(residual * residual)
    metrics = {
        "bias": F.avg(residual),
        "mse": mse,
        "rmse": F.sqrt(mse),
        "mae": F.avg(F.abs(residual)),
        "r2": F.when(is_non_constant(actual), 1 - F.try_divide(mse, F.var_pop(actual))),
    }
    return [metrics[name].alias(prefix + name) for name in metric_names]


def center_and_scale(value: Column | str) -> Column:
    """Return a column's mean and population standard deviation for standardization.

    A constant column gets its own value as ``center`` and 1 as ``spread``, so it standardizes to
    exactly 0.
    """
    stats = F.struct(F.avg(value).alias("center"), F.stddev_pop(value).alias("spread"))
    constant_stats = F.struct(
        F.coalesce(F.min(value), F.lit(0.0)).alias("center"), F.lit(1.0).alias("spread")
    )
    return F.when(is_non_constant(value), stats).otherwise(constant_stats)
