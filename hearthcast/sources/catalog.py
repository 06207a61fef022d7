"""Locate sources in a folder and read them with their declared schemas.

A source named ``x`` resolves to the file or folder ``x.parquet`` or ``x.csv``. Files that keep
their publishers' names are mapped in the folder's ``sources.json`` instead, for example
``{"home_values": "prices/by_county.csv"}``. Columns are matched by name, so input files may have
a different column order or extra columns.
"""

import re
from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from hearthcast.session import run_concurrently
from hearthcast.sources import files
from hearthcast.sources.schemas import (
    PANEL_SOURCES,
    SCHEMAS,
    parse_column_month,
    require_columns,
)

Sources = Mapping[str, DataFrame]

# These files are trusted, so a malformed line fails the read. Deliveries that may contain malformed
# lines go through ``sources.deliveries`` instead.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "escape": '"',
        "nullValue": "NA",
        "emptyValue": "NA",
        "ignoreLeadingWhiteSpace": True,
        "ignoreTrailingWhiteSpace": True,
    },
}

_CSV_FILE_PATTERN = re.compile(r"\.csv(\.gz|\.bz2)?$", re.IGNORECASE)

# Replacement column names for source headers that are SQL keywords.
_RESERVED_HEADER_RENAMES = {
    "start": "start_",
    "sort": "sort_no",
    "type": "field_type",
    "length": "field_length",
    "version": "version_no",
}


def column_name(header: str) -> str:
    """Normalize a header: ``Field Name`` becomes ``field_name`` and dates get a ``v_`` prefix."""
    name = re.sub(r"[ -]", "_", header.strip().lower())
    return (
        f"v_{name}" if name[:1].isdigit() else _RESERVED_HEADER_RENAMES.get(name, name)
    )


class SourceLocation(NamedTuple):
    path: str
    file_format: str


def find_source(spark: SparkSession, folder: str, name: str) -> SourceLocation | None:
    """Return the location of a source in the folder, or None if it is not found."""
    for file_format in _READ_OPTIONS:
        if files.exists(spark, path := f"{folder}/{name}.{file_format}"):
            return SourceLocation(path, file_format)
    rel_path = (files.read_json(spark, f"{folder}/sources.json") or {}).get(name)
    if rel_path is None:
        return None
    return SourceLocation(
        f"{folder}/{rel_path}",
        "csv" if _CSV_FILE_PATTERN.search(rel_path) else "parquet",
    )


def _require_source(spark: SparkSession, folder: str, name: str) -> SourceLocation:
    location = find_source(spark, folder, name)
    if location is None:
        raise FileNotFoundError(
            f"{folder} holds no {name}.parquet, no {name}.csv and no valid sources.json with {name}"
        )
    return location


def _resolve_schema(name: str, file_schema: StructType) -> StructType:
    """Apply the declared types to the file schema. Raise if a declared column is missing."""
    declared_types = {field.name: field.dataType for field in SCHEMAS[name]}
    require_columns(name, map(column_name, file_schema.names), declared_types)

    def resolve_field(field: StructField) -> StructField:
        column = column_name(field.name)
        fallback_type = (
            field.dataType if parse_column_month(column) is None else DoubleType()
        )
        return StructField(field.name, declared_types.get(column, fallback_type))

    return StructType([resolve_field(field) for field in file_schema])


def _with_column_names(df: DataFrame, schema: StructType) -> DataFrame:
    names = [column_name(header) for header in schema.names]
    return df if names == schema.names else df.toDF(*names)


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a source with its declared types, validating one Parquet footer or CSV header."""
    path, file_format = _require_source(spark, folder, name)
    options = _READ_OPTIONS[file_format]
    df = spark.read.load(path, file_format, **options)
    schema = _resolve_schema(name, df.schema)
    if schema != df.schema:
        df = spark.read.load(path, file_format, schema, **options)
    return _with_column_names(df, schema)


def read_source_stream(
    spark: SparkSession, folder: str, name: str, **options
) -> DataFrame:
    """Read a source as a file stream, with the same schema validation as ``read_source``."""
    path, file_format = _require_source(spark, folder, name)
    static_df = spark.read.load(path, file_format, **_READ_OPTIONS[file_format])
    schema = _resolve_schema(name, static_df.schema)
    # The file stream source accepts a single file only if its path is a glob pattern.
    parent, _, basename = path.rpartition("/")
    options = _READ_OPTIONS[file_format] | options
    stream_df = spark.readStream.load(
        f"{parent}/{{{basename}}}", file_format, schema, **options
    )
    return _with_column_names(stream_df, schema)


def load_sources(
    spark: SparkSession, folder: str, names: Iterable[str] = PANEL_SOURCES
) -> dict[str, DataFrame]:
    """Load sources concurrently, keyed by name. Defaults to the six panel sources."""
    names = list(names)
    tables = run_concurrently(
        spark, [partial(read_source, spark, folder, name) for name in names]
    )
    return dict(zip(names, tables, strict=True))


def register_sources(sources: Sources) -> None:
    """Register the sources as temporary views for ``spark.sql``."""
    for name, df in sources.items():
        df.createOrReplaceTempView(name)
