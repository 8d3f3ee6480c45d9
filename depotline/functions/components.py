"""Connected components of an edge table by alternating star operations.

Both operations replace a node's edges by edges to the smallest node it knows.
The large star moves larger neighbours there, the small star the others, so
chains fold up and the number of rounds grows with the logarithm of the longest
chain, not with its length. Rounds end when the edges stop changing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.sources.state import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    return both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """`node` and `component`, its smallest reachable node, for every node of the edge table.

    Nodes may be of any type with an order. Edges with a null end are ignored;
    a node that only links to itself is its own component.
    """
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    pairs = cut_lineage(pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    alone = pairs.where("u = v").select(F.col("u").alias("node"), F.col("u").alias("component"))
    current, before = pairs.where("u != v"), None
    while True:
        current = cut_lineage(_small_star(_large_star(current)))
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    linked = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    found = linked.union(roots)
    return found.union(alone.join(found, "node", "left_anti"))
