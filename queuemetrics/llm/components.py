"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuemetrics.llm.common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component`` for nodes that have an edge. Each round takes the
    smallest label among neighbours and then the label of that label, which halves the
    remaining distance, so long chains end in few rounds. Labels are aggregated before
    they are shuffled; a node with very many edges is an ordinary skewed join key.
    """
    both = staged(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("to"))
        jump = labels.select(F.col("node").alias("to"), F.col("component").alias("beyond"))
        after = staged(step.join(jump, "to").select("node", "before", F.least("to", "beyond").alias("component")), "labels")
        labels = after.select("node", "component")
        if after.where("before <> component").isEmpty():
            return labels
