"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node in ``edges`` (``a``, ``b``).

    Each pass takes the smallest label among a node's neighbours and then the label of
    that label, so chains shorten by half or more. Labels are stored after every pass.
    """
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near")))
        lower = (labels.join(near, labels["node"] == near["a"])
                 .select("node", F.col("component").alias("was"), F.least("component", "near").alias("component")))
        ahead = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        found = (lower.join(ahead, "component", "left")
                 .select("node", "was", F.least("component", "further").alias("component")).checkpoint())
        labels = found.select("node", "component")
        if found.where("was != component").isEmpty():
            return labels
