"""Fine-tune the saved network on new data, and promote it to production only if it improves."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.months import month_index
from hearthcast.functions.statistics import error_metrics
from hearthcast.model.checkpoints import Checkpoint, load_model, save_model
from hearthcast.model.features import labelled_rows
from hearthcast.model.scoring import prediction, score
from hearthcast.operators.profiling import summarize
from hearthcast.plans.scoring.checkpoints import (
    SCORE_COLUMNS,
    checkpoint_metrics,
    fine_tune_checkpoint,
)
from hearthcast.plans.updates.refresh import feature_panel_refresh
from hearthcast.sources import files
from hearthcast.sources.schemas import TARGET
from hearthcast.sources.tables import read_table, create_small_dataframe, write_table

# The most recent labelled months are held out to compare the two networks.
TEST_MONTHS = 3

_PROMOTION_LOG_SCHEMA = "run_no int, model string, test_mse double"
_REPORT_SCHEMA = (
    "model string, base_epoch bigint, n_train bigint, n_test bigint, train_mse double, "
    "test_mse double, in_service boolean, n_scored bigint, mean_prediction double"
)


def _model_path(folder: str, run_no: int, model: str) -> str:
    return f"{folder}/promotions/run-{run_no:05}/{model}"


def _read_latest_promotion(spark: SparkSession, folder: str) -> Row | None:
    promotion_log = read_table(spark, f"{folder}/service_log", _PROMOTION_LOG_SCHEMA)
    return promotion_log.orderBy(F.desc("run_no")).head()


def load_production_model(spark: SparkSession, folder: str) -> Checkpoint:
    """Load the model selected by the latest promotion run in this output folder."""
    promotion = _read_latest_promotion(spark, folder)
    if promotion is None:
        raise FileNotFoundError(f"{folder} records no model in service")
    return load_model(spark, _model_path(folder, promotion.run_no, promotion.model))


def _evaluate_networks(
    labelled_df: DataFrame, is_test: Column, networks: dict[str, Checkpoint]
) -> DataFrame:
    """Compute each network's row counts and MSE on the train and test splits in one pass."""
    train_target = F.when(~is_test, F.col(TARGET))
    test_target = F.when(is_test, F.col(TARGET))
    aggregates = [
        [
            F.lit(name).alias("model"),
            F.count(train_target).alias("n_train"),
            F.count(test_target).alias("n_test"),
            *error_metrics(F.col(name), train_target, "mse", prefix="train_"),
            *error_metrics(F.col(name), test_target, "mse", prefix="test_"),
        ]
        for name in networks
    ]
    predictions = {name: prediction(network) for name, network in networks.items()}
    return summarize(labelled_df.withColumns(predictions), aggregates)


def price_model_promotion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Fine-tune the best checkpoint on the refreshed panel, then score with the better network.

    The ``candidate`` is trained on all but the three most recent labelled months, and replaces the
    ``current`` network only if its error on those months is lower. Each run saves both networks
    under ``promotions``, appends its decision to ``service_log`` and writes ``panel_scores``. To
    continue from an earlier run, pass the network that it selected as ``model``.
    """
    folder = files.resolve_output_folder(spark, out_dir)
    if checkpoint_metrics(spark, data_dir, folder, model).filter("is_best").isEmpty():
        return create_small_dataframe(spark, [], _REPORT_SCHEMA)
    current = load_model(spark, f"{folder}/current_model")

    panel = feature_panel_refresh(spark, data_dir, folder)
    labelled_df = labelled_rows(panel)
    months = sorted(
        month for (month,) in labelled_df.select(month_index()).distinct().collect()
    )
    is_test = month_index().isin(months[-TEST_MONTHS:])
    networks = {"current": current, "candidate": current}
    if len(months) > TEST_MONTHS:
        networks["candidate"], _ = fine_tune_checkpoint(
            current, labelled_df.filter(~is_test)
        )

    metrics = {
        row.model: row
        for row in _evaluate_networks(labelled_df, is_test, networks).collect()
    }
    should_promote = (
        bool(months) and metrics["candidate"].test_mse < metrics["current"].test_mse
    )
    champion = "candidate" if should_promote else "current"

    last_promotion = _read_latest_promotion(spark, folder)
    run_no = last_promotion.run_no + 1 if last_promotion else 1
    for name, network in networks.items():
        save_model(spark, network, _model_path(folder, run_no, name))
    promotion_df = create_small_dataframe(
        spark, [(run_no, champion, metrics[champion].test_mse)], _PROMOTION_LOG_SCHEMA
    )
    promotion_df.write.parquet(f"{folder}/service_log", mode="append")

    scored_df = score(panel, load_production_model(spark, folder)).select(
        *SCORE_COLUMNS
    )
    scores = write_table(scored_df, f"{folder}/panel_scores")
    scoring_stats = dict.fromkeys(networks, (False, None, None))
    scoring_stats[champion] = (
        True,
        *scores.agg(F.count("*"), F.avg("prediction")).head(),
    )
    report = [
        (name, current.epoch, *metrics[name][1:], *scoring_stats[name])
        for name in networks
    ]
    return create_small_dataframe(spark, report, _REPORT_SCHEMA)
