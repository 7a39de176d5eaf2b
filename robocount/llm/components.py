"""Connected components of a table of links, by joins and groupings alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from robocount.llm.tables import saved


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the smallest of its component, which is the root.

    `links` has two integer columns. Rounds of star contraction: each node's larger neighbours, then
    its smaller ones, are hung on the smallest node next to it, until nothing changes. Paths shrink
    by half each time, so rounds grow with the logarithm of the longest one.
    """
    one, other = links.columns
    edges = links.where(F.col(one) != F.col(other)).select(F.greatest(one, other).alias("node"), F.least(one, other).alias("root"))
    edges = saved(edges.distinct(), "links")
    before = None
    while (mark := _mark(edges)) != before:
        before = mark
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node")
        hung = smaller.select(F.col("root").alias("node"), F.col("least").alias("root")).where("node != root")
        edges = saved(hung.union(least.select("node", "least")).distinct(), "links")
    return edges
