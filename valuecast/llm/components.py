"""Connected components of a graph whose edges form a distributed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecast.llm.storage import stored


def _ranked(node: str, links: str, turn: int) -> Column:
    """A node with its rank in this turn.  In every other turn those with the most
    links come first, so that a star merges at once.  Otherwise the order is
    random and new each time, so that long chains shrink as fast."""
    most = -F.col(links) if turn % 2 == 0 else F.lit(0)
    return F.struct(most.alias("links"), F.xxhash64(F.lit(turn), F.col(node)).alias("rank"),
                    F.col(node).alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a`` and ``b``) with the
    smallest node it is connected to.

    Every turn merges each node into the lowest-ranked node among itself and
    its neighbours and keeps the edges between merged nodes.  The graph shrinks
    by a constant factor a turn, so the number of turns grows with the
    logarithm of its size.  Neighbours are only ever aggregated, never gathered,
    so one node may hold any share of the edges.

    Returns ``node`` and ``component``.  Edges with a null end are ignored; an
    edge from a node to itself makes it known without linking it.
    """
    edges = stored(edges.select("a", "b").where("a is not null and b is not null")
                   .distinct(), "edges")
    labels = (edges.select(F.col("a").alias("node"))
              .union(edges.select("b")).distinct()
              .withColumn("label", F.col("node")))
    edges, turn = edges.where("a <> b"), 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        links = both.groupBy("a").agg(F.count("*").alias("links"))
        near = (both.join(links.toDF("b", "links"), "b").groupBy("a")
                .agg(F.min(_ranked("b", "links", turn)).alias("near")))
        merged = stored(
            near.join(links, "a")
            .select(F.col("a").alias("from"),
                    F.least("near", _ranked("a", "links", turn))["node"].alias("into")),
            "merged")
        labels = stored(
            labels.join(merged, labels["label"] == merged["from"], "left")
            .select("node", F.coalesce("into", "label").alias("label")), "labels")
        left, right = merged.toDF("a", "into_a"), merged.toDF("b", "into_b")
        edges = stored(edges.join(left, "a").join(right, "b")
                       .where("into_a <> into_b")
                       .select(F.col("into_a").alias("a"),
                               F.col("into_b").alias("b")).distinct(), "edges")
        turn += 1
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
