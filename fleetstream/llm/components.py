"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.common import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: columns ``node, root``.

    ``edges`` has two columns of one type, read as undirected links; null ends,
    self-links and repeated links are ignored.  All nodes of a component get
    the same ``root``, one of its nodes.

    Every round lets each node step to the neighbour that comes first in a
    random order drawn anew for the round, then replaces the edges' ends by the
    nodes stepped to.  That removes a constant share of the nodes whatever the
    shape of the graph, long chains included, so the number of rounds grows
    with the logarithm of the largest component.  A node with very many links
    costs one partial minimum per task, and its rows in the joins are split by
    adaptive execution.
    """
    left, right = edges.columns
    live = stage(
        edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b").distinct(), "components-edges"
    )
    steps: list[DataFrame] = []
    while not live.isEmpty():
        rank = F.struct(F.xxhash64("b", F.lit(len(steps))).alias("h"), F.col("b").alias("n"))
        both = live.union(live.select("b", "a"))
        first = both.groupBy("a").agg(F.min(rank).alias("best"))
        own = F.struct(F.xxhash64("a", F.lit(len(steps))).alias("h"), F.col("a").alias("n"))
        step = stage(first.select(F.col("a").alias("node"), F.least("best", own)["n"].alias("to")), "components-step")
        steps.append(step)
        ends = live.join(step.select(F.col("node").alias("a"), F.col("to").alias("a2")), "a")
        ends = ends.join(step.select(F.col("node").alias("b"), F.col("to").alias("b2")), "b")
        live = stage(
            ends.select(F.col("a2").alias("a"), F.col("b2").alias("b")).where("a <> b").distinct(), "components-edges"
        )
    if not steps:
        return live.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps[-1].select("node", F.col("to").alias("root"))
    for step in reversed(steps[:-1]):
        later = found.select(F.col("node").alias("to"), "root")
        found = step.join(later, "to", "left").select("node", F.coalesce("root", "to").alias("root"))
    return found
