"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.common import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached, for links ``(a, b)``.

    In each pass a node takes the smallest label among its neighbours, then its label's own label,
    so that long chains shrink quickly.  Passes are written to the shared folder and end when
    no label changes.  Nodes without links are not returned.
    """
    edges = staged(links.select("a", "b").union(links.select("b", "a")).toDF("node", "other").distinct(),
                   "links")
    labels = staged(edges.groupBy("node").agg(F.min(F.least("node", "other")).alias("label")), "labels")
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("label").alias("near")))
        lower = (labels.join(near, "node")
                 .select("node", F.col("label").alias("was"), F.least("label", "near").alias("label")))
        further = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        after = staged(lower.join(further, "label", "left")
                       .select("node", "was", F.least("label", F.coalesce("further", "label")).alias("label")),
                       "labels")
        labels = after.select("node", "label")
        if after.filter("was <> label").isEmpty():
            return labels.withColumnRenamed("label", "component")
