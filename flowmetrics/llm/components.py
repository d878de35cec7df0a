"""Connected components of a large, sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.store import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (a, b).

    Returns (node, component). Every round gives a node the smallest label among
    its neighbours and then follows that label's own label, which halves long
    chains. Labels stay in Spark; only the number of changes reaches the driver.
    """
    both = keep(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = keep(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        offered = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("offered"))
        )
        pointed = labels.select(F.col("node").alias("best"), F.col("component").alias("further"))
        step = (
            labels.join(offered, "node")
            .select("node", "component", F.least("component", "offered").alias("best"))
            .join(pointed, "best")
            .select("node", F.least("best", "further").alias("component"), (F.least("best", "further") < F.col("component")).alias("changed"))
        )
        step = keep(step, "labels")
        labels = step.select("node", "component")
        if not step.filter("changed").limit(1).count():
            return labels
