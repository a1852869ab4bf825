"""Connected components of a graph given as a table of links, of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscore.session import materialize


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """One star step: the neighbours of every node are linked to the smallest node around it.

    A large star moves the neighbours above the node, a small star those below it
    and the node itself. Either keeps the components as they are.
    """
    if large:
        around = links.union(links.select("b", "a")).toDF("node", "other")
    else:
        around = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).repartition("node")
    smallest = around.groupBy("node").agg(F.min("other").alias("least"))
    joined = around.join(smallest, "node").withColumn("least", F.least("least", "node"))
    if large:
        moved = joined.filter("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        own = smallest.select(F.col("node").alias("a"), F.col("least").alias("b"))
        moved = joined.select(F.col("other").alias("a"), F.col("least").alias("b")).union(own)
    return moved.filter("a <> b")


def _unfinished(links: DataFrame) -> int:
    """How many nodes keep links (a, b), a > b, from being stars around their smallest nodes."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1 and up > 0").count()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for all nodes of ``links`` but the smallest of each component.

    ``links`` has two columns of one orderable type without NULLs; the component
    is named by its smallest node. Links of a node to itself and repeated ones
    change nothing; without links the result is empty. Large and small star steps
    alternate until every component is one star; each round is written to the
    checkpoint folder.
    """
    links = links.toDF("a", "b").filter("a <> b")
    current = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while _unfinished(current):
        current = materialize(_stars(_stars(current, large=True), large=False).distinct())
    return current.toDF("node", "component")
