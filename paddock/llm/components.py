"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _spread(links: DataFrame) -> DataFrame:
    """Passes the smallest name along the links until no name changes.

    In each pass a node takes the smallest name among its neighbours and then the name that this
    name's own node has, so long chains shorten fast. Every pass is written to the checkpoint
    folder.
    """
    both = _both_ways(links).checkpoint()
    names = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")).checkpoint()
    while True:
        nearest = both.join(names, both.b == names.node).groupBy("a").agg(F.min("component").alias("near"))
        taken = names.join(nearest, names.node == nearest.a).select("node", F.col("component").alias("old"), F.least("component", "near").alias("taken"))
        further = names.select(F.col("node").alias("taken"), F.col("component").alias("further"))
        passed = taken.join(further, "taken").select("node", "old", F.least("taken", "further").alias("component")).checkpoint()
        names = passed.select("node", "component")
        if passed.where("component < old").isEmpty():
            return names


def components(links: DataFrame) -> DataFrame:
    """Returns (node, component) for every node in ``links`` (a, b); a component is named after its smallest node.

    Names spread over a forest first, each node's link to its smallest neighbour. All links are then
    read once, as links between the forest's trees, and few of them are left to follow. So the work
    of a group with very many links grows with its nodes.
    """
    links = links.select("a", "b").where("a <> b").checkpoint()
    trees = _spread(_both_ways(links).groupBy("a").agg(F.min("b").alias("b")))
    between = links
    for end in ("a", "b"):
        tree = trees.select(F.col("node").alias(end), F.col("component").alias(f"{end}_tree"))
        between = between.join(tree, end)
    between = between.select(F.col("a_tree").alias("a"), F.col("b_tree").alias("b")).where("a <> b").distinct().checkpoint()
    if between.isEmpty():
        return trees
    joined = _spread(between).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    return trees.join(joined, "component", "left").select("node", F.coalesce("whole", "component").alias("component"))
