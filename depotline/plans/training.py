"""The training graph: who trains whom, followed through several steps.

`trains` rows are edges from a trainee up to a trainer. Both queries iterate
joins over the edge table until nothing changes, writing each round's new rows
to the shared checkpoint folder. Lineage takes as many rounds as its longest
shortest path, groups take about the logarithm of theirs.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.functions.components import connected_components
from depotline.sources.state import cut_lineage, State, shared_folder


def training_chains(state: State) -> DataFrame:
    """Every (trainee, ancestor) pair reachable upward, with the fewest steps.

    Semi-naive breadth-first search: each round extends only the pairs found in
    the previous round by one edge, and keeps the ones not already known, so a
    pair is first met at its shortest depth and cycles end the search.
    """
    shared_folder(state["trains"].sparkSession)
    edges = (
        state["trains"]
        .where(F.col("trainer").isNotNull() & F.col("trainee").isNotNull())
        .select(F.col("trainee").alias("via"), F.col("trainer").alias("up"))
        .distinct()
        .transform(cut_lineage)
    )
    known = (
        edges.where(F.col("via") != F.col("up"))
        .select(F.col("via").alias("trainee"), F.col("up").alias("ancestor"), F.lit(1).cast("bigint").alias("depth"))
        .transform(cut_lineage)
    )
    rounds, frontier = [known], known
    for depth in count(2):
        step = (
            frontier.join(edges, frontier["ancestor"] == edges["via"])
            .select("trainee", F.col("up").alias("ancestor"))
            .where(F.col("trainee") != F.col("ancestor"))
            .distinct()
            .join(reduce(DataFrame.union, rounds).select("trainee", "ancestor"), ["trainee", "ancestor"], "left_anti")
            .select("trainee", "ancestor", F.lit(depth).cast("bigint").alias("depth"))
            .transform(cut_lineage)
        )
        if step.isEmpty():
            return reduce(DataFrame.union, rounds)
        rounds.append(step)
        frontier = step


def training_groups(state: State) -> DataFrame:
    """Connected groups of the undirected training graph, named by their smallest username."""
    groups = connected_components(state["trains"], "trainer", "trainee").transform(cut_lineage)
    named = groups.select(F.col("node").alias("username"), F.col("component").alias("group_id"))
    sizes = named.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return named.join(sizes, "group_id").select("username", "group_id", "group_size")
