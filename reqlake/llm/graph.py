"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlake.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``edges`` (``a``, ``b``).

    Every round a node takes the smallest root around it, and then that root's own root,
    so distances shrink by half. Rounds are stored, and the last one changes nothing. So are the given
    edges: they may come out differently when computed again, and both directions must agree.
    """
    edges = stored(edges.select("a", "b"), "links")
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).withColumnRenamed("a", "node"), "roots")
    while True:
        near = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy("a")
            .agg(F.min("root").alias("near"))
            .join(labels, F.col("a") == labels["node"])
            .select("node", F.col("root").alias("old"), F.least("near", "root").alias("root"))
        )
        above = labels.select(F.col("node").alias("root"), F.col("root").alias("top"))
        after = stored(near.join(above, "root").select("node", "old", F.least("root", "top").alias("root")), "roots")
        labels = after.select("node", "root")
        if after.where("root <> old").isEmpty():
            return labels
