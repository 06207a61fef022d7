"""Baseline price-change models used to benchmark the network."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.keys import COUNTY_MONTH
from hearthcast.functions.statistics import error_metrics
from hearthcast.model.features import SCALED_FEATURES, SEED
from hearthcast.model.linear import Moments
from hearthcast.plans.inputs import load_training_set
from hearthcast.sources import files
from hearthcast.sources.schemas import PANEL_FEATURES, TARGET

RANDOM_FOREST_PARAMS = {
    "numTrees": 12,
    "maxDepth": 8,
    "minInstancesPerNode": 20,
    "featureSubsetStrategy": "0.6",
}


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model on the prepared features as a baseline for the network.

    Returns one row with the coefficients in standardised units and the training and validation
    errors. If the fit is not unique, the minimum-norm solution is used.
    """
    dataset = load_training_set(spark, data_dir)
    feature_cols = [f"z_{feature}" for feature in PANEL_FEATURES]
    moments = Moments.by_group(
        dataset.side("train"), F.col("side"), [*feature_cols, TARGET]
    )
    if not moments:
        raise ValueError("there are no rows with a target to learn from")
    fit = moments["train"].fit()

    actual = {
        split: F.when(F.col("side") == split, F.col(TARGET))
        for split in ("train", "val")
    }
    coefficients = zip(PANEL_FEATURES, fit.coefficients.tolist(), strict=True)
    predicted = F.col("prediction")
    return dataset.rows.withColumn("prediction", fit.prediction(feature_cols)).agg(
        *(F.count(values).alias(f"n_{split}") for split, values in actual.items()),
        F.lit(fit.intercept).alias("intercept"),
        *(F.lit(value).alias(f"coef_{feature}") for feature, value in coefficients),
        *error_metrics(predicted, actual["train"], "mse", prefix="train_"),
        *error_metrics(predicted, actual["val"], "mse", "mae", "r2", prefix="val_"),
    )


def tree_model_challenger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a random forest challenger on the same features and split as the network.

    Saves the fitted ``forest_model`` with its feature statistics, and returns its predictions for
    the validation rows.
    """
    dataset = load_training_set(spark, data_dir)
    assembler = VectorAssembler(inputCols=SCALED_FEATURES, outputCol="features")
    forest = RandomForestRegressor(labelCol=TARGET, seed=SEED, **RANDOM_FOREST_PARAMS)
    model = Pipeline(stages=[assembler, forest]).fit(dataset.side("train"))

    path = f"{files.resolve_output_folder(spark, out_dir)}/forest_model"
    model.write().overwrite().save(path)
    dataset.store_statistics(path)
    scored_df = model.transform(dataset.side("val"))
    return scored_df.select(*COUNTY_MONTH, F.col(TARGET).alias("actual"), "prediction")
