"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyweave.llm.text import keep


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest id around each node.

    With ``larger``, a node hands its larger neighbours to that id; otherwise its
    smaller ones and itself. The two in turn shorten all paths.
    """
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        linked = edges.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        smallest = edges.groupBy("a").agg(F.min("b").alias("root"))
        linked = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            smallest.select("a", F.col("root").alias("b")))
    return linked.filter("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``a`` and ``root``: the smallest id that every linked id can reach.

    ``edges`` has two id columns, ``a`` and ``b``, in either order. Ids that are the
    smallest of their component are not returned. Alternates "large star" and
    "small star" steps until nothing changes; no step gathers a node's neighbours.
    """
    edges = keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .filter("a > b").distinct())
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == mark or now[0] == 0:
            return edges.select("a", F.col("b").alias("root"))
        mark = now
        edges = keep(_stars(_stars(edges, True), False))
