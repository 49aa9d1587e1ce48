"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresignal.operators.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges`` (columns a, b).

    In each round a node takes the smallest label among its neighbours' and then the label of the node that
    its own label names, so labels travel twice as far each time.  Rounds end when no label changes.  Each
    round's labels are written to the shared folder, which keeps the plan short and survives lost executors.
    """
    both = edges.where("a <> b").select("a", "b")
    both = stage(both.union(both.select("b", "a")).distinct(), "component-edges")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
                   "component-labels")
    while True:
        heard = (both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node"))
                 .agg(F.min("component").alias("heard")))
        nearer = labels.join(heard, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "heard").alias("label"))
        named = labels.select(F.col("node").alias("label"), F.col("component").alias("named"))
        changed = stage(nearer.join(named, "label").select(
            "node", F.least("label", "named").alias("component"), "old"), "component-labels")
        labels = changed.drop("old")
        if changed.where("component <> old").isEmpty():
            return labels
