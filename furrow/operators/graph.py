"""Connected components of a bipartite graph, as iterated Spark joins.

Used to link customers who ship to the same address into households. Labels
start as each left node's own id; every round moves the smallest label across
the edges (left -> right -> left) and then follows each label one step
further (a label's own label), which roughly halves long chains per round.
Aggregations are partial before the shuffle, so a node with very many edges
costs no single task more than its share. Each round's labels are
checkpointed to the shared folder to keep the plan short. Rounds continue
until no label changes; there is no cap, the result is always exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.session import cut_lineage


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """For each left node with an edge: (node, component) where component is
    the smallest left node reachable through shared right nodes."""
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).dropDuplicates()
    e = cut_lineage(e)
    labels = cut_lineage(e.select("l").distinct().withColumn("label", F.col("l")))
    while True:
        right_min = e.join(labels, "l").groupBy("r").agg(F.min("label").alias("rl"))
        left_min = e.join(right_min, "r").groupBy("l").agg(F.min("rl").alias("label"))
        hop = left_min.select(F.col("l").alias("label"), F.col("label").alias("label2"))
        jumped = left_min.join(hop, "label", "left").select(
            "l", F.least("label", F.coalesce("label2", "label")).alias("label")
        )
        jumped = cut_lineage(jumped)
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old"), "l")
            .filter(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    return labels.select(F.col("l").alias(left), F.col("label").alias("component"))
