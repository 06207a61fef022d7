"""Column-level profiling statistics in long format."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from hearthcast.operators.relational import union_all
from hearthcast.sources.tables import create_small_dataframe


def _is_missing_expr(field: StructField) -> str:
    is_null = f"`{field.name}` IS NULL"
    can_be_nan = isinstance(field.dataType, (DoubleType, FloatType))
    return f"{is_null} OR isnan(`{field.name}`)" if can_be_nan else is_null


def _count_missing_by_position(source_name: str, df: DataFrame) -> DataFrame:
    flags = ", ".join(map(_is_missing_expr, df.schema))
    return (
        df.selectExpr(f"posexplode(array({flags})) AS (pos, is_missing)")
        .groupBy((F.col("pos") + 1).alias("position"))
        .agg(F.count("*").alias("n_rows"), F.count_if("is_missing").alias("n_missing"))
        .withColumn("source_name", F.lit(source_name))
    )


def count_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column, with its ``position``, ``n_rows`` and ``n_missing``.

    Null and NaN count as missing. Counting exploded flags keeps the plan small for tables with
    hundreds of columns, where one aggregate per column would be slow to compile.
    """
    counts = union_all(
        _count_missing_by_position(name, df) for name, df in tables.items()
    )
    metadata = create_small_dataframe(
        counts.sparkSession,
        [
            (name, column, position)
            for name, df in tables.items()
            for position, column in enumerate(df.columns, start=1)
        ],
        "source_name string, column_name string, position int",
    )
    profile = metadata.join(counts, ["source_name", "position"], "left").fillna(0)
    return profile.select(*metadata.columns, "n_rows", "n_missing")


def summarize(
    df: DataFrame, row_aggs: Iterable[Sequence[Column]], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate in a single pass, returning one row per group and list of aliased aggregates."""
    structs = F.array(*(F.struct(*aggs) for aggs in row_aggs))
    return df.groupBy(*by).agg(structs.alias("_lines")).select(*by, F.inline("_lines"))
