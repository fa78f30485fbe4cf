"""Connected components of a graph of long ids, by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headliner.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) reaches: (node, component).

    In every round a node takes the smallest component among its neighbours and
    then that component's own, so that long chains shorten by half.
    """
    edge = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("edge")
    both = written(edges.where("a <> b").select(edge).select("edge.*").distinct())
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("component")))
    total = None
    while True:
        found = labels.agg(F.sum(F.col("component").cast("decimal(20,0)"))).first()[0]
        if found == total:
            return labels
        total = found
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.least("component", "near").alias("component"))
        onward = nearer.select(F.col("node").alias("component"), F.col("component").alias("onward"))
        labels = written(nearer.join(onward, "component").select("node", F.col("onward").alias("component")))
