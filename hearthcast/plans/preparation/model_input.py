"""Jobs that prepare the panel for a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.keys import COUNTY_MONTH
from hearthcast.functions.numbers import count_true
from hearthcast.model import features
from hearthcast.model.features import FEATURES, SEED, VALIDATION_SHARE, TrainingSet
from hearthcast.operators.sampling import exact_split
from hearthcast.plans.inputs import has_sources, load_panel, load_training_set
from hearthcast.sources import files
from hearthcast.sources.schemas import PANEL_FEATURES, TARGET
from hearthcast.sources.tables import materialize


def imputed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unlabelled panel rows and impute missing features with their exact medians.

    Medians are computed over the labelled rows, and default to 0 for an all-null feature.
    ``n_filled`` is the number of imputed values in each row.
    """
    labelled_df = materialize(features.labelled_rows(load_panel(spark, data_dir)))
    with_null_counts = labelled_df.withColumn(
        "n_filled", count_true(map(F.isnull, FEATURES))
    )
    imputed_df = with_null_counts.withColumns(
        features.impute_features(features.fit_medians(labelled_df))
    )
    return imputed_df.select(*COUNTY_MONTH, *FEATURES, TARGET, "n_filled")


def feature_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the imputation medians and the scaler used in training, and write ``feature_statistics``.

    Scoring must reuse these statistics. Medians are computed over all labelled rows; the mean and
    population standard deviation are computed over the imputed training split only.
    """
    return load_training_set(spark, data_dir).store_statistics(
        files.resolve_output_folder(spark, out_dir)
    )


def training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Prepare the model's input: drop unlabelled rows, impute, split 80/20 and standardise.

    Writes ``training_set``, partitioned by ``side``, and ``feature_statistics`` for use in scoring.
    """
    folder = files.resolve_output_folder(spark, out_dir)
    is_stored = not has_sources(spark, data_dir)
    features.write_training_set(load_panel(spark, data_dir), folder, is_stored)
    return TrainingSet.load(spark, folder).rows


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled rows, assigning exactly 20% (rounded up) to validation.

    Use this when split sizes must be exact. Unlike in ``training_set``, duplicate rows may end up
    in different splits. The split is deterministic and independent of row order and file layout.
    """
    panel = load_panel(spark, data_dir, ["avg_temperature", "home_values"])
    labelled_df = panel.select(*COUNTY_MONTH, "avg_temp_f", TARGET).filter(
        F.isnotnull(TARGET)
    )
    split = F.when(F.col("chosen"), "val").otherwise("train")
    return (
        exact_split(labelled_df, VALIDATION_SHARE, SEED)
        .withColumn("side", split)
        .drop("chosen")
    )


def row_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each stage from the panel to the train/validation split, in one pass.

    ``n_incomplete`` counts the labelled rows with at least one feature that needs imputation.
    """
    split = F.when(F.isnotnull(TARGET), features.assign_split())
    is_incomplete = count_true(map(F.isnull, PANEL_FEATURES)) > 0
    return (
        load_panel(spark, data_dir)
        .withColumn("side", split)
        .agg(
            F.count("*").alias("n_rows"),
            F.count(TARGET).alias("n_with_target"),
            F.count_if(F.isnotnull(TARGET) & is_incomplete).alias("n_incomplete"),
            F.count_if(F.col("side") == "train").alias("n_train"),
            F.count_if(F.col("side") == "val").alias("n_val"),
        )
    )
