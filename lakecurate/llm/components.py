"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate.llm.tables import saved


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hooked(links: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours on the smallest node around each node.

    ``larger`` moves a node's larger neighbours, otherwise the node itself and
    its smaller ones.  The minimum combines before its shuffle and is stored, so
    that the join reads two plain tables and Spark can split a node with very
    many links over tasks.
    """
    around = _both_ways(links) if larger else links  # a > b in every link
    least = saved(around.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
    moved = around.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select("b", "least").union(least).toDF("a", "b")
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``; component is the smallest node reachable.

    Rounds of hanging larger neighbours, then smaller ones, on the local minimum
    turn each component into a star around its smallest node; their number grows
    with the logarithm of the longest chain.  Each round's links are written to
    shared storage.  Links with a null end and links of a node with itself are
    ignored; repeated links count once.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = saved(_hooked(_hooked(links, larger=True), larger=False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
