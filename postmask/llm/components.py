"""Connected components of an undirected graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmask.llm.common import stored


def component_ids(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every linked node.

    ``links`` has two comparable columns, ``a`` and ``b``; order, repeats and
    self links don't matter.  Alternates two steps until nothing changes: every
    node ties its larger neighbours to its smallest one (large star), then its
    smaller ones (small star).  Each is an aggregation and a join, so a node with
    very many links needs no task of its own.  Rounds grow with the logarithm of
    the longest chain.
    """
    edges = _ordered(links.select("a", "b"))
    edges = stored(edges, "links")
    before = None
    while True:
        edges = stored(_star(_star(edges, larger=True), larger=False), "links")
        # The sum of hashes names the set of links, which are distinct.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, the larger node in ``a``."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    if larger:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges
    smallest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    tied = near.join(smallest, "a")
    if larger:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        # The node itself hangs on its smallest neighbour, and so do the others.
        tied = tied.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                           F.col("low").alias("b"))
    return _ordered(tied)
