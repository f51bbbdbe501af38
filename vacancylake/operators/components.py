"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.session import materialize


def _followed(hooks: DataFrame) -> DataFrame:
    """``hooks`` (node, target) with every target replaced by the end of its chain."""
    while True:
        onward = hooks.select(F.col("node").alias("target"), F.col("target").alias("_next"))
        longer = materialize(
            hooks.join(onward, "target", "left").select("node", F.coalesce("_next", "target").alias("target"), F.col("_next").isNotNull().alias("moved")),
            "followed-links",
        )
        hooks = longer.select("node", "target")
        if longer.where("moved").isEmpty():
            return hooks


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component's name is its least node.

    Each component joins its least neighbour, chains are followed to their end, and the links between what is
    left are taken again, so the number of components that still have links halves at least each time.
    """
    links = materialize(links.select("a", "b").where("a <> b").distinct(), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    found = materialize(nodes.withColumn("component", F.col("node")), "components")
    while not links.isEmpty():
        both = links.select(F.col("a").alias("node"), F.col("b").alias("target")).union(links.select("b", "a"))
        hooks = _followed(materialize(both.groupBy("node").agg(F.min("target").alias("target")).where("target < node"), "least-neighbours"))
        found = found.join(hooks.select(F.col("node").alias("component"), "target"), "component", "left")
        found = materialize(found.select("node", F.coalesce("target", "component").alias("component")), "components")
        for side in ("a", "b"):
            moved = hooks.select(F.col("node").alias(side), F.col("target").alias("_to"))
            other = "b" if side == "a" else "a"
            links = links.join(moved, side, "left").select(F.coalesce("_to", side).alias(side), other)
        links = materialize(links.where("a <> b").distinct(), "links")
    return found
