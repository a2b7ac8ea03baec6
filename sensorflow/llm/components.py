"""Connected components of a graph by repeated hooking, on tables that shrink with every pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.tables import stored, stored_with


def _roots(parents: DataFrame) -> DataFrame:
    """Let every ``node`` point at the end of its chain of parents (parents are smaller than their nodes)."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        jumped, moved = stored_with(parents.join(above, "parent", "left"), "parents", F.count("above"))
        parents = jumped.select("node", F.coalesce("above", "parent").alias("parent"))
        if not moved:
            return parents


def _replaced(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """``df`` with the values of ``column`` that are nodes of ``parents`` replaced by their parents."""
    return (df.join(parents.withColumnRenamed("node", column), column, "left")
              .withColumn(column, F.coalesce("parent", column)).drop("parent"))


def merge_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels (``node, component``) after joining the components that ``links`` (``a, b``) connect.

    Every node of a link must have a label, which is the smallest node of its component.
    """
    def between(df: DataFrame) -> tuple[DataFrame, int]:
        return stored_with(df.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                           "component-links")

    named = labels.withColumnRenamed("component", "parent")
    edges, left = between(_replaced(_replaced(links.select("a", "b"), "a", named), "b", named))
    while left:
        # Every component but the smallest of its neighbourhood joins its smallest neighbour.
        parents = _roots(edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent")))
        labels = stored(_replaced(labels, "component", parents), "components")
        edges, left = between(_replaced(_replaced(edges, "a", parents), "b", parents))
    return labels
