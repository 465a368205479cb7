"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """node and label, the smallest node of its component, for every node of `links` (a long, b long).

    Each turn, a node takes the smallest label around it and then that label's
    own label, so that the number of turns grows with the logarithm of a
    chain's length.  A node's labels are reduced before they are shuffled.
    """
    both = staged(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
                  "graph")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
                    .select("node", F.least("node", "label").alias("label")), "labels")
    while True:
        around = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        nearer = labels.join(around, labels.node == around.a, "left").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        above = labels.select(F.col("node").alias("label"), F.col("label").alias("top"))
        moved = staged(nearer.join(above, "label", "left").select(
            "node", "old", F.least("label", "top").alias("label")), "labels")
        labels = moved.select("node", "label")
        if moved.where("old <> label").isEmpty():
            return labels
