"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframes.llm import tables


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node in ``links`` (a, b).

    Every round, a node takes the smallest label among its neighbours and then that label's
    own label, so that long chains shrink quickly.
    """
    both = tables.stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                         .where("a != b").distinct(), "links")
    labels = tables.stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        stepped = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("to"))
        jump = labels.select(F.col("node").alias("to"), F.col("component").alias("further"))
        after = tables.stored(stepped.join(jump, "to", "left").select(
            "node", "before", F.least("to", "further").alias("component")), "labels")
        labels = after.select("node", "component")
        if after.where("component != before").isEmpty():
            return labels
