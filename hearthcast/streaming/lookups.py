"""Static lookup tables for streaming jobs, cached in storage to reduce per-batch reads."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthcast.operators.panel import Lookups
from hearthcast.operators.prices import build_region_series, split_series_by_year
from hearthcast.session import run_concurrently
from hearthcast.sources import files
from hearthcast.sources.catalog import find_source, load_sources, read_source
from hearthcast.sources.schemas import PANEL_SOURCES
from hearthcast.sources.tables import YearPartitionedTable, read_table, write_table


def _load_cached_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    cache_dir: str,
    data_dir: str,
    source_names: Iterable[str],
) -> dict[str, DataFrame]:
    """Load tables from the cache, rebuilding it whenever a source changes.

    Tables with a ``year`` column are partitioned by it.
    """

    def write_to_cache(name: str) -> None:
        df, path = tables[name], f"{cache_dir}/{name}"
        if "year" in df.columns:
            YearPartitionedTable(spark, path, df.schema).write(df, gather_years=False)
        else:
            write_table(df, path)

    manifest_path = f"{cache_dir}/sources.json"
    paths = {name: find_source(spark, data_dir, name).path for name in source_names}
    fingerprints = {
        name: files.get_path_fingerprint(spark, path) for name, path in paths.items()
    }
    if files.read_json(spark, manifest_path) != fingerprints:
        files.write_json(spark, manifest_path, None)
        run_concurrently(spark, [partial(write_to_cache, name) for name in tables])
        files.write_json(spark, manifest_path, fingerprints)
    return {
        name: read_table(spark, f"{cache_dir}/{name}", tables[name].schema)
        for name in tables
    }


def load_cached_panel_lookups(
    spark: SparkSession, data_dir: str, cache_dir: str
) -> Lookups:
    static_sources = [name for name in PANEL_SOURCES if name != "avg_temperature"]
    lookups = Lookups.of(load_sources(spark, data_dir, static_sources))
    tables = {
        **lookups.monthly,
        "hazards": lookups.hazards,
        "series": split_series_by_year(lookups.series),
    }
    cached_tables = _load_cached_tables(
        spark, tables, cache_dir, data_dir, static_sources
    )
    hazards_df = cached_tables.pop("hazards")
    series_df = cached_tables.pop("series")
    return Lookups(
        monthly=cached_tables, hazards=hazards_df, series=series_df, are_stored=True
    )


def load_cached_region_years(
    spark: SparkSession, data_dir: str, cache_dir: str
) -> DataFrame:
    series_df = split_series_by_year(
        build_region_series(read_source(spark, data_dir, "home_values"))
    )
    return _load_cached_tables(
        spark, {"series": series_df}, cache_dir, data_dir, ["home_values"]
    )["series"]
