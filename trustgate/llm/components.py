"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustgate.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``edges`` (a, b: long); component is its least node.

    Each round gives a node the least label among its neighbours', then follows that
    label's own label, so long chains shrink fast. Labels are checkpointed
    after every round and never leave the executors.
    """
    both = checkpointed(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(
        F.min(F.least("a", "b")).alias("component")))
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a")
                .agg(F.min("component").alias("near")))
        stepped = (labels.join(near, labels.node == near.a, "left")
                   .select("node", F.least("component", "near").alias("label"),
                           F.col("component").alias("old")))
        jump = stepped.select(F.col("node").alias("at"), F.col("label").alias("further"))
        moved = checkpointed(stepped.join(jump, stepped.label == jump["at"], "left").select(
            "node", F.least("label", "further").alias("component"), "old"))
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
