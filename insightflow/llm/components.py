"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from insightflow.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` (the smallest node of its component) for every node of links (a, b).

    Each pass takes the smallest label among a node's neighbours and then the label of that label,
    so labels travel in growing steps. Passes end when no label changes; each is a stored table.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct()
    both = stored(both, "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("label").alias("was"), F.least("label", "near").alias("label"))
        of_label = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = stored(lower.join(of_label, "label", "left").select("node", "was", F.least("label", F.coalesce("next", "label")).alias("label")), "labels")
        labels = moved.select("node", "label")
        if moved.where("was <> label").isEmpty():
            return labels
