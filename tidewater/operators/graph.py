"""Connected components of an edge list, as iterated DataFrame joins.

Every node starts labelled with itself; each round, a node takes the smallest label among itself
and its neighbours, and the labels then jump along their own label chain (a node takes its
label's label), which roughly halves the remaining distance each round. Rounds repeat until no
label changes. Each round's labels are checkpointed to the session's reliable checkpoint folder,
so the lineage stays one round long however many rounds run. Work per round is a join of the edge
list with the labels and a partially aggregated ``min`` per node; no node's neighbourhood is
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.config import checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", src: str = "src",
                         dst: str = "dst") -> DataFrame:
    """(node, component): component is the smallest node id in the node's connected component.

    ``nodes`` lists every node (isolated ones included); ``edges`` are undirected (src, dst)
    pairs of the same type as the node ids. Runs until the labelling is stable.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    both = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
            .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
            .filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
            .distinct())
    both = both.checkpoint(eager=True)
    labels = (nodes.select(F.col(node).alias("n")).unionByName(both.select(F.col("a").alias("n")))
              .filter(F.col("n").isNotNull()).distinct()
              .select("n", F.col("n").alias("label")))
    labels = labels.checkpoint(eager=True)
    while True:
        offered = both.join(labels, both["b"] == labels["n"]).select(F.col("a").alias("n"), "label")
        merged = labels.unionByName(offered).groupBy("n").agg(F.min("label").alias("label"))
        parent = merged.select(F.col("n").alias("p"), F.col("label").alias("pl"))
        jumped = (merged.join(parent, merged["label"] == parent["p"], "left")
                  .select("n", F.least("label", F.coalesce("pl", "label")).alias("label")))
        jumped = jumped.checkpoint(eager=True)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "n")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
