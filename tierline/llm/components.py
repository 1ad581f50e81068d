"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``component``.

    ``links`` holds pairs ``a``, ``b`` of non-NULL ids. Each round gives a node
    the smallest label among its own and its neighbours', then follows that
    label to the label of the node it names, so long chains shorten by half or
    more per round. Minimum labels combine before the shuffle, so a node with
    very many links is no bottleneck. Nodes without links have no row.
    """
    both = scratch.keep(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = scratch.keep(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        offers = both.join(labels, both.b == labels.node).select(F.col("a").alias("node"), "component")
        smallest = offers.union(labels.select("node", "component")).groupBy("node").agg(F.min("component").alias("near"))
        names = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        followed = smallest.join(names, "near").select("node", F.least("near", "far").alias("component"))
        following = scratch.keep(followed)
        changed = following.join(labels.withColumnRenamed("component", "before"), "node").where("component <> before")
        done = changed.isEmpty()
        labels = following
        if done:
            return labels
