"""Jobs that report the history and impact of revisions from the climate update feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.keys import COUNTY_MONTH
from hearthcast.operators import revisions
from hearthcast.operators.climate import merge_climate_sources
from hearthcast.operators.ordering import with_row_numbers
from hearthcast.operators.profiling import summarize
from hearthcast.sources import files
from hearthcast.sources.catalog import load_sources, read_source
from hearthcast.sources.schemas import CLIMATE_SOURCES, MEASURES
from hearthcast.sources.tables import write_table


def climate_revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of revised climate readings, with each version's validity period.

    Writes ``climate_history``. A single reading can have an unbounded number of revisions, so
    version numbering is distributed across tasks.
    """
    updates = revisions.get_valid_climate_updates(
        read_source(spark, data_dir, "climate_updates")
    )
    versions = with_row_numbers(
        updates.distinct(),
        order=["issued_at", "update_id"],
        group=[*COUNTY_MONTH, "measure"],
        neighbours=["reading", "issued_at"],
    )
    history = versions.select(
        "update_id",
        "measure",
        *COUNTY_MONTH,
        F.col("row_no").cast("int").alias("version"),
        "reading",
        F.col("previous.reading").alias("previous_reading"),
        F.col("issued_at").alias("valid_from"),
        F.col("next.issued_at").alias("valid_to"),
        F.isnull("next").alias("is_current"),
    )
    return write_table(
        history, f"{files.resolve_output_folder(spark, out_dir)}/climate_history"
    )


def _revision_impact_aggregates(measure: str) -> list[Column]:
    is_updated = revisions.is_revised(measure)
    new_value = F.col(measure)
    old_value = F.col(f"old.{measure}")
    delta = new_value - old_value
    return [
        F.lit(measure).alias("measure"),
        F.count_if(is_updated).alias("n_updated"),
        F.count_if(new_value.isNotNull() & old_value.isNull()).alias("n_added"),
        F.count_if(is_updated & new_value.isNull() & old_value.isNotNull()).alias(
            "n_withdrawn"
        ),
        F.count(delta).alias("n_restated"),
        F.avg(delta).alias("mean_shift"),
        F.avg(F.abs(delta)).alias("mean_abs_shift"),
        F.max(F.abs(delta)).alias("max_abs_shift"),
    ]


def climate_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how much revised readings differ from the originals, by year and measure.

    Each county-month is counted once, using its latest update. Large or systematically biased
    revisions mean that a model trained on the original readings should be retrained.
    """
    sources = load_sources(spark, data_dir, [*CLIMATE_SOURCES, "climate_updates"])
    original_df = merge_climate_sources(sources).select(
        *COUNTY_MONTH, F.struct(*MEASURES).alias("old")
    )
    latest_df = revisions.get_latest_climate(sources["climate_updates"])
    joined_df = latest_df.join(original_df, COUNTY_MONTH, "left")
    return summarize(
        joined_df, map(_revision_impact_aggregates, MEASURES), by=["year"]
    ).filter("n_updated > 0")
