"""Connected components over a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.session import checkpointed


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("src").agg(F.min("dst").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (src, dst of one orderable type).

    ``component`` is the smallest node reachable. Self-links name a node
    without neighbours; links with a null end are ignored.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. This turns
    each component into a star around its smallest node in a number of rounds
    that grows with the logarithm of its size. Both steps are aggregates and
    joins, so a node with very many neighbours is spread over tasks, and each
    round is saved in the shared checkpoint folder.
    """
    clean = links.select("src", "dst").dropna()
    nodes = clean.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    edges = checkpointed(
        clean.where("src <> dst")
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("dst").alias("src"),
                                              F.col("src").alias("dst")))
        low = _smallest_neighbour(both).select("src", F.least("src", "low").alias("low"))
        larger = (both.join(low, "src").where("dst > src and dst <> low")
                  .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())
        low = _smallest_neighbour(larger)
        smaller = (larger.join(low, "src").where("dst <> low")
                   .select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                   .unionByName(low.select("src", F.col("low").alias("dst"))).distinct())
        edges = checkpointed(smaller)
        state = edges.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("src", "dst"), F.lit(1 << 31)))
                          ).first()
        if state == seen:
            break
        seen = state
    return nodes.join(edges.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce("dst", "node").alias("component"))
