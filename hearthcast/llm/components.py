"""Distributed connected components using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.storage import ScratchDir


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``component`` from ``labels``, if it has one."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    relabelled = df.join(lookup, column, "left").withColumn(
        column, F.coalesce("_label", column)
    )
    return relabelled.select(*df.columns)


def _find_roots(parents: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Find each node's root by pointer jumping, doubling the distance in every iteration."""
    while True:
        hops = parents.select(
            F.col("node").alias("component"), F.col("component").alias("next")
        )
        parents = scratch.store(
            parents.join(hops, "component", "left").select(
                "node",
                F.coalesce("next", "component").alias("component"),
                F.col("next").isNotNull().alias("moved"),
            )
        )
        if parents.filter("moved").isEmpty():
            return parents.drop("moved")


def merge_components(df: DataFrame, edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Replace each row's ``component`` with the smallest one reachable via edges (``a``, ``b``).

    Each iteration points every node at its smallest neighbour and contracts each resulting tree
    into one node. Two iterations at least halve the number of nodes that still have edges. All
    join inputs are materialized, so Spark can split a high-degree node's edges across tasks.
    """
    while True:
        endpoints = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        edges = scratch.store(edges.filter("a <> b").select(*endpoints).distinct())
        if edges.isEmpty():
            return scratch.store(df)
        parents = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("component")
        )
        roots = _find_roots(scratch.store(parents), scratch)
        df = relabel(df, "component", roots)
        edges = relabel(relabel(edges, "a", roots), "b", roots)
