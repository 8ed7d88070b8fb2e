"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) of every node in ``links`` (a, b).

    Each round takes the smallest label among a node's neighbours, then that label's own label,
    so a chain shortens by half. Rounds are written to the checkpoint folder; only the count of
    changed nodes reaches the driver. Repeated links, and links in either direction, count once.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")).checkpoint()
    changed = 1
    while changed:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearer = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        new = nearer.join(jump, "component").select("node", "old", F.least("component", "next").alias("component")).checkpoint()
        changed = new.where("old != component").limit(1).count()
        labels = new.select("node", "component")
    return labels
