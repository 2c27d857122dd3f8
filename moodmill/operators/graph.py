"""Iterative graph jobs: connected components and score propagation.

Both iterate DataFrame joins and aggregations.  Lineage is cut every few
rounds with a reliable checkpoint to the cluster's checkpoint folder, so a
lost executor recomputes at most a few rounds and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 3


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node label of its component.

    ``nodes`` has ``id, label`` (label: any orderable value, for example the
    smallest post id the node stands for); ``edges`` has ``src, dst``.

    Two steps alternate until the edges stop changing: every node links its
    larger neighbours, then its smaller ones, to the smallest of them.  Paths
    shorten by a factor each time, so the rounds grow with the logarithm of
    the longest path, and no step gathers a node's neighbours in one place."""
    links = edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    )
    links, before = links.distinct().checkpoint(), None
    while (state := _fingerprint(links)) != before:
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(least, "u").where("v <> m")
        links = larger.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        smaller = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = smaller.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()
    member = nodes.select("id", "label").join(links.withColumnRenamed("u", "id"), "id", "left")
    member = member.select("id", "label", F.coalesce("v", "id").alias("root"))
    return member.join(member.groupBy("root").agg(F.min("label").alias("least")), "root").select(
        "id", F.col("least").alias("label")
    )


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def propagate_scores(
    values: DataFrame, edges: DataFrame, seeds: DataFrame, rounds: int = 10
) -> DataFrame:
    """Synchronous weighted-mean propagation.

    ``values``: ``node, value`` (start values); ``edges``: ``u, v, w``
    (both directions present); ``seeds``: ``node`` whose value is fixed.
    Each round, every other node takes the ``w``-weighted mean of its
    neighbours' previous values, or keeps its value without neighbours."""
    e = edges.checkpoint()
    fixed = seeds.select("node").withColumn("seed", F.lit(True))
    cur = values.join(fixed, "node", "left").select("node", "value", F.coalesce("seed", F.lit(False)).alias("seed"))
    cur = cur.checkpoint()
    for i in range(rounds):
        msg = e.join(cur.select(F.col("node").alias("u"), F.col("value").alias("xu")), "u").groupBy("v").agg(
            (F.sum(F.col("w") * F.col("xu")) / F.sum("w")).alias("mean")
        )
        nxt = cur.join(msg.withColumnRenamed("v", "node"), "node", "left").select(
            "node",
            F.when(F.col("seed") | F.col("mean").isNull(), F.col("value")).otherwise(F.col("mean")).alias("value"),
            "seed",
        )
        cur = nxt.checkpoint() if (i + 1) % CHECKPOINT_EVERY == 0 else nxt
    return cur
