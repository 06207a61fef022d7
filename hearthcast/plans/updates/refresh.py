"""Jobs that apply the climate and home value update feeds to the feature panel."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.functions.months import to_utc_date
from hearthcast.operators.panel import Lookups
from hearthcast.operators.patching import apply_patch, build_panel_patch
from hearthcast.sources import files
from hearthcast.sources.catalog import load_sources
from hearthcast.sources.panel_files import get_panel_table
from hearthcast.sources.schemas import FEEDS, PANEL_SOURCES
from hearthcast.sources.tables import collect_distinct_years, materialize


def feature_panel_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new and revised climate readings and home values into the stored feature panel.

    Builds ``feature_panel`` first if it is missing from the output folder. Only the affected year
    partitions are rewritten. The feeds are change logs: each run needs every update issued since
    the source snapshot.
    """
    sources = load_sources(spark, data_dir, [*PANEL_SOURCES, *FEEDS])
    lookups = Lookups.of(sources)
    table = get_panel_table(spark, files.resolve_output_folder(spark, out_dir))
    if not table.is_written():
        table.write(lookups.complete(sources["avg_temperature"]))
    table.merge(build_panel_patch(sources), partial(apply_patch, lookups=lookups))
    return table.read()


def feature_panel_as_of(
    spark: SparkSession, data_dir: str, before: datetime | None = None
) -> DataFrame:
    """Build a point-in-time panel for backtesting without look-ahead bias.

    Only updates issued earlier than ``before`` are applied. The cutoff defaults to the start (UTC)
    of the month of the latest climate update, giving the panel as of the last closed month.
    """
    sources = load_sources(spark, data_dir, [*PANEL_SOURCES, *FEEDS])
    if before is None:
        latest_month = F.trunc(to_utc_date(F.max("issued_at")), "month")
        (cutoff_date,) = sources["climate_updates"].agg(latest_month).head()
        is_before_cutoff = to_utc_date("issued_at") < F.lit(cutoff_date).cast("date")
    else:
        is_before_cutoff = F.col("issued_at") < before
    as_of_sources = sources | {
        feed: sources[feed].filter(is_before_cutoff) for feed in FEEDS
    }

    lookups = Lookups.of(sources)
    spine_df = sources["avg_temperature"]
    patch_df = materialize(build_panel_patch(as_of_sources))
    years = collect_distinct_years(patch_df)
    is_patched = F.col("year").isin(years)
    stale_df = materialize(
        lookups.in_years(years).complete(spine_df.filter(is_patched))
    )
    unchanged_df = lookups.complete(spine_df.filter(~is_patched))
    return unchanged_df.unionByName(apply_patch(stale_df, patch_df, lookups))
