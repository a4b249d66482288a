"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshrink.llm.staging import written


def component_labels(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (columns a, b) with the least node that it reaches.

    Every step takes the least label among a node's neighbours and then the
    label of that label, which halves the remaining distance; each step's
    labels are written, so lineage stays short and nothing passes the driver.
    Returns node and label; an edge from a node to itself is harmless.
    """
    both = written(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
                   "component-edges")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    labels = written(labels.select("node", F.least("node", "label").alias("label")), "component-labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        stepped = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("next"))
        jumped = stepped.join(labels.select(F.col("node").alias("next"), F.col("label").alias("far")), "next")
        moved = written(jumped.select("node", F.col("label").alias("old"), F.least("next", "far").alias("label")), "component-labels")
        labels = moved.select("node", "label")
        if moved.where("label < old").isEmpty():
            return labels
