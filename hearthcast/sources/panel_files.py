"""Read and write the feature panel as a year-partitioned table, or as CSV for text-based tools."""

from pyspark.sql import DataFrame, SparkSession

from hearthcast.sources.batch_tables import BatchTable
from hearthcast.sources.schemas import (
    DELIVERED_PANEL_SCHEMA,
    PANEL_SCHEMA,
    SEA_LEVEL_PANEL_SCHEMA,
    require_columns,
)
from hearthcast.sources.tables import YearPartitionedTable

# Schemas of the panel output tables, keyed by table name.
_PANEL_TABLES = {
    "feature_panel": PANEL_SCHEMA,
    "sea_level_panel": SEA_LEVEL_PANEL_SCHEMA,
    "delivered_panel": DELIVERED_PANEL_SCHEMA,
}
_STREAMED_PANEL = "streamed_panel"
_PANEL_NAMES = [*_PANEL_TABLES, _STREAMED_PANEL]


class AmbiguousPanelError(ValueError):
    """Raised when a folder contains multiple panels and the caller did not specify one."""


def get_panel_table(
    spark: SparkSession, folder: str, name: str = "feature_panel"
) -> YearPartitionedTable:
    """Return a handle to a panel table in an output folder. The table may not exist yet."""
    return YearPartitionedTable(spark, f"{folder}/{name}", _PANEL_TABLES[name])


def get_streamed_panel_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, f"{folder}/{_STREAMED_PANEL}", PANEL_SCHEMA)


def split_panel_path(path: str) -> tuple[str, str | None]:
    """Split a panel path into folder and table name. Return ``(path, None)`` for other paths."""
    folder, _, name = path.rstrip("/").rpartition("/")
    return (folder or ".", name) if name in _PANEL_NAMES else (path, None)


def _find_complete_panels(
    spark: SparkSession, folder: str, names: list[str]
) -> list[YearPartitionedTable | BatchTable]:
    tables = (
        (
            get_streamed_panel_table(spark, folder)
            if name == _STREAMED_PANEL
            else get_panel_table(spark, folder, name)
        )
        for name in names
    )
    return [table for table in tables if table.is_written()]


def read_stored_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read the fully written panel table at ``path``, or the only one in that folder."""
    folder, name = split_panel_path(path)
    exact_matches = _find_complete_panels(spark, folder, [name] if name else [])
    match exact_matches or _find_complete_panels(spark, path, _PANEL_NAMES):
        case []:
            raise FileNotFoundError(
                f"{path} holds neither the source avg_temperature nor a complete stored panel "
                f"({', '.join(_PANEL_NAMES)})"
            )
        case [YearPartitionedTable() as table] if table.is_being_merged():
            raise RuntimeError(
                f"a merge into {table.path} is unfinished; run it to its end"
            )
        case [table]:
            return table.read()
        case tables:
            choices = " or ".join(table.path for table in tables)
            raise AmbiguousPanelError(
                f"{path} holds several panels; name {choices} instead"
            )


def write_panel_csv(panel: DataFrame, path: str) -> None:
    """Write the panel as CSV with a header, nulls as empty fields and full-precision numbers."""
    panel.select(*PANEL_SCHEMA.names).write.csv(path, mode="overwrite", header=True)


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a panel from CSV with the declared types, rejecting files with missing columns.

    One file's header is validated up front. The others are checked against it as they are read.
    """
    schema = spark.read.csv(path, header=True).schema
    require_columns(path, schema.names, PANEL_SCHEMA.names)
    for field in PANEL_SCHEMA:
        schema[field.name].dataType = field.dataType
    df = spark.read.csv(path, schema, header=True, enforceSchema=False, mode="FAILFAST")
    return df.select(*PANEL_SCHEMA.names)
