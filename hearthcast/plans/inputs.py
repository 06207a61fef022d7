"""Loaders for common job inputs: the feature panel and model checkpoints.

Given a folder of sources, the loaders build the panel. Given a stored panel, or an output folder
containing exactly one, they read it instead to avoid recomputing the joins.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.keys import COUNTY_MONTH
from hearthcast.model.checkpoints import (
    CHECKPOINT_SCHEMA,
    Checkpoint,
    latest_checkpoint,
)
from hearthcast.model.features import TrainingSet
from hearthcast.operators.panel import (
    Lookups,
    build_panel,
    build_county_histories,
    select_spine_columns,
)
from hearthcast.session import run_concurrently
from hearthcast.sources import files
from hearthcast.sources.catalog import find_source, load_sources, read_source
from hearthcast.sources.panel_files import split_panel_path, read_stored_panel
from hearthcast.sources.schemas import CLIMATE_SOURCES, PANEL_SOURCES, TARGET
from hearthcast.sources.tables import read_table


def has_sources(spark: SparkSession, data_dir: str) -> bool:
    return find_source(spark, data_dir, "avg_temperature") is not None


def load_panel(
    spark: SparkSession,
    data_dir: str,
    required_sources: Collection[str] = PANEL_SOURCES,
) -> DataFrame:
    """Load the panel with at least the columns derived from ``required_sources``."""
    if has_sources(spark, data_dir):
        return build_panel(load_sources(spark, data_dir, required_sources))
    return read_stored_panel(spark, data_dir)


def load_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the key columns and average temperature of every panel row, without any joins."""
    if has_sources(spark, data_dir):
        return select_spine_columns(read_source(spark, data_dir, "avg_temperature"))
    return select_spine_columns(read_stored_panel(spark, data_dir))


def count_panel_rows(spark: SparkSession, data_dir: str) -> int:
    return load_spine(spark, data_dir).count()


def enrich_spine_sample(
    data_dir: str, spine: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Join the panel columns onto a bounded sample of spine rows, reading only their counties."""
    spark = spine.sparkSession
    counties = sorted({row.fips for row in spine.select("fips").collect()} - {None})
    if has_sources(spark, data_dir):
        lookups = Lookups.of(load_sources(spark, data_dir))
        return lookups.in_counties(counties).complete(spine, *passthrough_cols)
    # Rows for the same county-month differ only in line id and average temperature.
    features = read_stored_panel(spark, data_dir).drop("line_id", "avg_temp_f")
    county_months = features.filter(F.col("fips").isin(*counties)).distinct()
    base = select_spine_columns(spine, *passthrough_cols)
    lookup_cols = county_months.drop(*COUNTY_MONTH).columns
    return base.join(county_months, COUNTY_MONTH, "left").select(
        *base.columns, *lookup_cols
    )


def load_county_histories(
    spark: SparkSession, data_dir: str, measures: Collection[str]
) -> DataFrame:
    """Load one row per county-month with mean temperature, other ``measures`` and price change.

    The rows are partitioned by county, so windows over a county need no further shuffle.
    """
    if has_sources(spark, data_dir):
        climate = [
            source for source, measure in CLIMATE_SOURCES.items() if measure in measures
        ]
        return build_county_histories(
            load_sources(spark, data_dir, [*climate, "home_values"])
        )
    other_cols = [column for column in [*measures, TARGET] if column != "avg_temp_f"]
    return (
        read_stored_panel(spark, data_dir)
        .filter("fips IS NOT NULL")
        .groupBy(*COUNTY_MONTH)
        .agg(
            F.avg("avg_temp_f").alias("avg_temp_f"),
            *(F.max(c).alias(c) for c in other_cols),
        )
        .repartition("fips")
    )


def load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    is_stored = not has_sources(spark, data_dir)
    return TrainingSet.prepare(load_panel(spark, data_dir), is_stored=is_stored)


def load_checkpoints(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Load checkpoints from the ``model`` path, or the folder's ``model_checkpoints`` if unset."""
    if model is None:
        return read_source(spark, split_panel_path(data_dir)[0], "model_checkpoints")
    if not files.exists(spark, model):
        raise FileNotFoundError(f"there is no stored model at {model}")
    return read_table(spark, model, CHECKPOINT_SCHEMA)


def load_panel_and_network(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> tuple[DataFrame, Checkpoint]:
    """Load the panel and the latest checkpoint from ``load_checkpoints`` concurrently."""
    panel, checkpoint = run_concurrently(
        spark,
        [
            lambda: load_panel(spark, data_dir),
            lambda: latest_checkpoint(load_checkpoints(spark, data_dir, model)),
        ],
    )
    return panel, checkpoint
