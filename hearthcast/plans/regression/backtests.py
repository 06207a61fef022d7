"""Evaluate how well a linear model generalises to unseen years and counties.

Moments are computed per year or fold in a single pass. They can be summed to form any training set,
and they give a fit's exact holdout errors, so no row is read twice.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.model.linear import Moments
from hearthcast.plans.inputs import load_panel
from hearthcast.sources.schemas import PANEL_FEATURES, TARGET
from hearthcast.sources.tables import create_small_dataframe

N_FOLDS = 5

_ERROR_COLUMNS = (
    "n_train bigint, n_test bigint, mse double, bias double, naive_mse double"
)


def _compute_moments_by(
    group_key: Column, spark: SparkSession, data_dir: str
) -> dict[int, Moments]:
    """Compute moments per group over the panel rows that have every feature and a target."""
    columns = [*PANEL_FEATURES, TARGET]
    complete_df = load_panel(spark, data_dir).dropna(subset=columns)
    return Moments.by_group(complete_df, group_key, columns)


def _compute_holdout_errors(train_moments: list[Moments], test: Moments) -> tuple:
    """Return the values for ``_ERROR_COLUMNS``. The naive forecast is the mean training target."""
    train = reduce(add, train_moments)
    fit = train.fit()
    mse, bias = test.errors(fit) if fit.is_unique else (None, None)
    naive_mse, _ = test.errors(train.mean_only())
    return train.n_rows, test.n_rows, mse, bias, naive_mse


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a linear model on each year after fitting it on all prior years.

    Unlike a random split, this does not leak future data into training. Only rows with every
    feature are used. ``naive_mse`` is the error of always predicting the prior years' mean.
    """
    moments_by_year = _compute_moments_by(F.col("year"), spark, data_dir)
    rows = [
        (year, *_compute_holdout_errors(train_moments, test))
        for year, test in moments_by_year.items()
        if (
            train_moments := [
                moments_by_year[other] for other in moments_by_year if other < year
            ]
        )
    ]
    return create_small_dataframe(spark, rows, f"test_year int, {_ERROR_COLUMNS}")


def county_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a linear model with five-fold cross-validation grouped by county.

    Three features are constant within a county, so splitting by county-month leaks county identity
    and overstates performance. Here all of a county's rows are held out together.
    """
    moments_by_fold = _compute_moments_by(
        F.crc32(F.col("fips").cast("string")) % N_FOLDS + 1, spark, data_dir
    )
    rows = [
        (fold, *_compute_holdout_errors(train_moments, test))
        for fold, test in moments_by_fold.items()
        if (
            train_moments := [
                moments_by_fold[other] for other in moments_by_fold if other != fold
            ]
        )
    ]
    return create_small_dataframe(spark, rows, f"fold int, {_ERROR_COLUMNS}")
