"""Error analysis and sensitivity analysis jobs for the latest checkpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.keys import state_code
from hearthcast.functions.statistics import error_metrics
from hearthcast.model.checkpoints import latest_checkpoint
from hearthcast.model.features import (
    FEATURES,
    SEED,
    impute_features,
    labelled_rows,
    with_features,
)
from hearthcast.model.scoring import prediction, score
from hearthcast.operators.panel import select_spine_columns
from hearthcast.operators.profiling import summarize
from hearthcast.operators.sampling import uniform_sample
from hearthcast.plans.inputs import (
    enrich_spine_sample,
    load_checkpoints,
    load_panel,
    load_panel_and_network,
)
from hearthcast.plans.scoring.checkpoints import SCORE_COLUMNS
from hearthcast.sources.schemas import TARGET, TEMPERATURES
from hearthcast.sources.tables import materialize

SUBTOTAL_KEY = -1
CELLS_PER_PERCENT = 8
SAMPLE_ROWS = 2000
WARMING_DELTAS_F = [1, 2, 4]


def residual_breakdown(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Compute error metrics by state and year. Subtotal rows use -1 for the state or year.

    Good overall metrics can hide systematic errors in a particular state or year. ``bias`` is
    the mean of prediction minus actual change.
    """
    panel, checkpoint = load_panel_and_network(spark, data_dir, model)
    metrics = error_metrics(
        F.col("prediction"), F.col(TARGET), "bias", "mae", "rmse", "r2"
    )
    return (
        score(panel.filter(F.isnotnull(TARGET)), checkpoint)
        .withColumn("state_code", state_code(F.col("fips")))
        .cube("state_code", "year")
        .agg(F.count("*").alias("n_rows"), *metrics)
        .fillna(SUBTOTAL_KEY, ["state_code", "year"])
    )


def prediction_scatter_grid(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Build a 2D histogram of actual versus predicted values that can be plotted at any data size.

    ``line_start`` and ``line_end`` are the endpoints of the ``y = x`` reference line.
    """
    panel, checkpoint = load_panel_and_network(spark, data_dir, model)
    histogram = materialize(
        score(panel.filter(F.isnotnull(TARGET)), checkpoint)
        .groupBy(
            F.floor(F.col(TARGET) * CELLS_PER_PERCENT).alias("actual_bin"),
            F.floor(F.col("prediction") * CELLS_PER_PERCENT).alias("predicted_bin"),
        )
        .agg(
            F.count("*").alias("n_points"),
            F.min(TARGET).alias("line_start"),
            F.max(TARGET).alias("line_end"),
        )
    )
    return histogram.withColumns(
        {
            "line_start": histogram.agg(F.min("line_start")).scalar(),
            "line_end": histogram.agg(F.max("line_end")).scalar(),
        }
    )


def prediction_sample(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Draw a deterministic uniform sample of 2000 labelled rows, then enrich and score only those.

    The sample is small enough to plot, and is independent of row order and file layout.
    """
    checkpoint = latest_checkpoint(load_checkpoints(spark, data_dir, model))
    panel = load_panel(spark, data_dir, ["avg_temperature", "home_values"])
    spine_sample = uniform_sample(
        select_spine_columns(panel.filter(F.isnotnull(TARGET))), SAMPLE_ROWS, SEED
    )
    enriched_sample = enrich_spine_sample(data_dir, spine_sample)
    return score(enriched_sample, checkpoint).select(*SCORE_COLUMNS)


def warming_scenarios(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Predict each county's mean price change if every month were 1, 2 or 4 degrees warmer.

    The increase is applied to all three temperature features after imputation. ``effect`` reflects
    associations learnt by the network and does not imply causation.
    """
    panel, checkpoint = load_panel_and_network(spark, data_dir, model)
    imputed = impute_features(checkpoint.scaling.fills)
    scenarios = {
        f"warmer_{delta_f}": prediction(
            checkpoint, {t: imputed[t] + delta_f for t in TEMPERATURES}
        )
        for delta_f in WARMING_DELTAS_F
    }
    features_df = with_features(panel.filter("fips IS NOT NULL"))
    scored_df = features_df.withColumns({"base": prediction(checkpoint), **scenarios})
    aggregates = [
        [
            F.lit(delta_f).alias("warming_f"),
            F.count("*").alias("n_rows"),
            F.avg("base").alias("base_prediction"),
            F.avg(scenario).alias("scenario_prediction"),
            (F.avg(scenario) - F.avg("base")).alias("effect"),
        ]
        for delta_f, scenario in zip(WARMING_DELTAS_F, scenarios, strict=True)
    ]
    return summarize(scored_df, aggregates, by=["fips"])


def feature_importance(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Measure how error and predictions change when a feature is masked with its imputation value.

    Returns one row per feature, computed over the labelled rows. A large ``mean_abs_shift`` means
    the network is sensitive to the feature; a positive ``mse_increase`` means it improves accuracy.
    """
    panel, checkpoint = load_panel_and_network(spark, data_dir, model)
    masked_predictions = {
        feature: prediction(checkpoint, {feature: F.lit(fill_value)})
        for feature, fill_value in zip(FEATURES, checkpoint.scaling.fills, strict=True)
    }
    # Overwrite each feature column with the prediction made with that feature masked.
    scored_df = labelled_rows(panel).withColumns(
        {"base": prediction(checkpoint), **masked_predictions}
    )
    mse = {
        name: F.expr(f"avg(pow({name} - {TARGET}, 2))") for name in ["base", *FEATURES]
    }
    aggregates = [
        [
            F.lit(feature).alias("feature"),
            mse["base"].alias("base_mse"),
            mse[feature].alias("masked_mse"),
            (mse[feature] - mse["base"]).alias("mse_increase"),
            F.expr(f"avg(abs({feature} - base))").alias("mean_abs_shift"),
        ]
        for feature in FEATURES
    ]
    return summarize(scored_df, aggregates)
