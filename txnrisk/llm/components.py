"""Connected components of a link table, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (a, b: long).

    The component is its smallest node.  Each round attaches every node's
    larger neighbours, then its smaller ones, to its smallest neighbour, so
    the links turn into one star per component after a number of rounds that
    grows with the logarithm of the longest chain.  The smallest neighbour of a
    node with very many links comes from partial aggregation; the join that
    hands it to the links relies on adaptive execution to split such a node.
    """
    edges = stored(_toward_smaller(links))
    before = None
    while before != (now := _fingerprint(edges)):
        before = now
        edges = stored(_attach(_attach(edges, larger=True), larger=False))
    hubs = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(hubs)


def _toward_smaller(links: DataFrame) -> DataFrame:
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _attach(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to its smallest one."""
    around = edges.union(edges.select("b", "a").toDF("a", "b")) if larger else edges
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = around.join(smallest, "a")
    if larger:
        return _toward_smaller(joined.where("b > a").select(F.col("b").alias("a"),
                                                            F.col("low").alias("b")))
    return _toward_smaller(joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
                           .union(smallest.select("a", F.col("low").alias("b"))))
