"""Joins price changes to peer group aggregates, avoiding a pairwise self-join of regions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.months import month_index
from hearthcast.operators.prices import (
    explode_non_null_changes,
    explode_monthly_changes,
)
from hearthcast.operators.relational import lookup_join
from hearthcast.sources.schemas import TARGET

# Row size estimate: 100 years of months, each with three numbers, their null flags and a pointer.
_GROUP_BYTES = 1200 * 40


def join_peer_totals(
    series: DataFrame, peers: DataFrame, group_col: str, *id_cols: str
) -> DataFrame:
    """Return each series' non-null changes with the ``total`` and ``n`` of its group's ``peers``.

    Both sides must cover the same months. A group's monthly totals are collected into one array,
    so each series is joined once, before it is exploded.
    """
    monthly_totals = (
        explode_monthly_changes(peers, group_col)
        .groupBy(group_col, month_index().alias("period"))
        .agg(F.sum(TARGET).alias("total"), F.count(TARGET).alias("n"))
    )
    packed_totals = monthly_totals.groupBy(group_col).agg(
        F.sort_array(F.collect_list(F.struct("period", "total", "n"))).alias("months")
    )
    joined = lookup_join(series, packed_totals, [group_col], row_bytes=_GROUP_BYTES)
    offset = (month_index() - F.expr("months[0].period")).cast("int")
    changes = explode_non_null_changes(joined, *id_cols, "months")
    return changes.withColumn("peers", F.get("months", offset)).drop("months")
