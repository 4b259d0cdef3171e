"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.corpus import stored


def thinned(edges: DataFrame) -> DataFrame:
    """Fewer edges a, b with the same components.

    Every a keeps its smallest b, to which its other b's are linked instead;
    such links are mostly shared by many a's.  No a may have very many b's.
    """
    stars = edges.groupBy("a").agg(F.min("b").alias("least"), F.collect_set("b").alias("all"))
    return stars.select("a", F.col("least").alias("b")).union(
        stars.where(F.size("all") > 1).select(F.explode("all"), "least")).where("a != b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """node and label (the smallest node it is connected with) for edges a, b.

    Every round takes over the smallest label among a node's neighbours, then
    that label's own label, so long chains shrink by half.  Labels are only
    ever grouped by minimum, which tasks do in part before the shuffle, and
    rounds end when none changes.  Every round is stored and reread, since a
    checkpoint keeps the estimated size of its plan, and estimates of joins
    multiply: their digits would double with each round.
    """
    both = stored(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
                                               ).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")),
                    "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        nearer = labels.join(near, "node").select("node", F.least("label", "near").alias("next"),
                                                  F.col("label").alias("old"))
        further = labels.select(F.col("node").alias("next"), F.col("label").alias("beyond"))
        step = stored(nearer.join(further, "next").select(
            "node", F.least("next", "beyond").alias("label"), "old"), "labels")
        labels = step.select("node", "label")
        if step.where("label != old").isEmpty():
            return labels
