"""Scoring, evaluation and fine-tuning jobs for ``model_checkpoints`` or a given ``model``."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.keys import COUNTY_MONTH
from hearthcast.functions.statistics import error_metrics
from hearthcast.model.checkpoints import Checkpoint, latest_checkpoint, save_model
from hearthcast.model.features import SCALED_FEATURES, labelled_rows
from hearthcast.model.scoring import prediction, score
from hearthcast.model.training import fine_tune
from hearthcast.operators.profiling import summarize
from hearthcast.plans.inputs import load_checkpoints, load_panel, load_panel_and_network
from hearthcast.sources import files
from hearthcast.sources.schemas import TARGET
from hearthcast.sources.tables import (
    materialize,
    create_small_dataframe,
    temporarily_stored,
    write_table,
)

SCORE_COLUMNS = [*COUNTY_MONTH, "avg_temp_f", TARGET, "prediction"]

FINE_TUNING_STEPS = 10

_METRICS_SCHEMA = (
    "epoch bigint, n_rows bigint, mse double, rmse double, mae double, r2 double, "
    "best_mse_so_far double, is_best boolean"
)


def checkpoint_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score every panel row with the latest checkpoint, and write ``panel_scores``.

    Unlabelled rows are scored too. Features are imputed and scaled with the statistics stored in
    the checkpoint, which is rejected if its shapes do not match the network architecture.
    """
    scored_df = score(*load_panel_and_network(spark, data_dir, model))
    folder = files.resolve_output_folder(spark, out_dir)
    return write_table(scored_df.select(*SCORE_COLUMNS), f"{folder}/panel_scores")


def checkpoint_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Evaluate every checkpoint in one pass, and save the best as ``current_model``.

    Returns one row per epoch, computed over all labelled panel rows. The best checkpoint has the
    lowest mean squared error, with ties broken by the earliest epoch.
    """
    checkpoints_df = load_checkpoints(spark, data_dir, model)
    # Safe to collect: there is at most one checkpoint per epoch, regardless of data size.
    checkpoints = [Checkpoint.from_row(row) for row in checkpoints_df.collect()]
    if not checkpoints:
        return create_small_dataframe(spark, [], _METRICS_SCHEMA)
    checkpoints.sort(key=lambda checkpoint: checkpoint.epoch)

    scored_df = labelled_rows(load_panel(spark, data_dir)).select(
        TARGET, F.array(*map(prediction, checkpoints)).alias("predictions")
    )
    aggregates = [
        [
            F.lit(checkpoint.epoch).cast("bigint").alias("epoch"),
            F.count("*").alias("n_rows"),
            *error_metrics(
                F.col("predictions")[i], F.col(TARGET), "mse", "rmse", "mae", "r2"
            ),
        ]
        for i, checkpoint in enumerate(checkpoints)
    ]
    metrics = summarize(scored_df, aggregates).collect()
    if not metrics[0].n_rows:
        return create_small_dataframe(
            spark, [(*row, None, False) for row in metrics], _METRICS_SCHEMA
        )

    mse_values = [row.mse for row in metrics]
    best_index = mse_values.index(min(mse_values))
    save_model(
        spark,
        checkpoints[best_index],
        f"{files.resolve_output_folder(spark, out_dir)}/current_model",
    )
    rows = [
        (*row, min(mse_values[: i + 1]), i == best_index)
        for i, row in enumerate(metrics)
    ]
    return create_small_dataframe(spark, rows, _METRICS_SCHEMA)


def fine_tune_checkpoint(
    checkpoint: Checkpoint, panel: DataFrame
) -> tuple[Checkpoint, list[tuple]]:
    """Run full-batch steps on the labelled rows; return the next epoch's checkpoint and losses."""
    scaled_df = labelled_rows(panel).select(*checkpoint.scaling.standardised(), TARGET)
    with temporarily_stored(scaled_df.toDF(*SCALED_FEATURES, TARGET)) as train_df:
        weights, losses = fine_tune(train_df, checkpoint.weights, FINE_TUNING_STEPS)
    return replace(checkpoint, epoch=checkpoint.epoch + 1, weights=weights), losses


def checkpoint_fine_tuning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Fine-tune the latest checkpoint with ten full-batch steps over the labelled panel rows.

    Writes the existing checkpoints and the new one, as the next epoch, to ``fine_tuned_checkpoints``.
    """
    checkpoints_df = load_checkpoints(spark, data_dir, model)
    tuned, losses = fine_tune_checkpoint(
        latest_checkpoint(checkpoints_df), load_panel(spark, data_dir)
    )
    # Materialize first, since ``model`` may point to the table that is about to be overwritten.
    combined_df = materialize(
        checkpoints_df.unionByName(tuned.to_table(spark), allowMissingColumns=True)
    )
    write_table(
        combined_df,
        f"{files.resolve_output_folder(spark, out_dir)}/fine_tuned_checkpoints",
    )
    return create_small_dataframe(spark, losses, "step int, n_rows bigint, mse double")
