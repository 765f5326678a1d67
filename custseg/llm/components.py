"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custseg.llm.scratch import Scratch


def relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace values of a column by their label; a value without one stays."""
    labels = labels.select(F.col("node").alias("__node"), F.col("label").alias("__label"))
    joined = rows.join(labels, F.col(column) == F.col("__node"), "left")
    return joined.withColumn(column, F.coalesce("__label", column)).drop("__node", "__label")


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """For every node of `links` (a, b): `node` and `label`, the smallest node it is connected to.

    Each round, every node moves to its smallest neighbour, if that is smaller, and on to that
    one's target; links between the merged nodes remain for the next round.
    """
    links = scratch.keep(links.select("a", "b").where("a <> b").distinct())
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = scratch.keep(nodes.withColumn("label", F.col("node")))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).where("label < node")
        step = scratch.keep(relabel(step, "label", step))
        found = scratch.keep(relabel(found, "label", step))
        links = relabel(relabel(links, "a", step), "b", step)
        links = scratch.keep(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return found
