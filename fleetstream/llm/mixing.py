"""Mixing sources to target weights by budgets that flow down a tree of
domains, languages and sources.

Everything here is DataFrame and SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.llm.common import SPACE_CLASS, free_name, stage

LEVELS = ("domain", "lang", "source")
_BINS = 4096


def word_tokens(text: str = "text") -> Column:
    """Words of a text as its size in tokens; a null or empty text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(rf"[^{SPACE_CLASS}]+")), F.lit(0)).cast("long")


def _shared(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Divide each parent's ``budget`` among its children.

    ``nodes`` has a row for each child with ``weight``, ``room`` (most tokens
    it can give) and its parent's ``budget``.  Each child asks for its share by
    weight; what a child cannot give goes to its siblings, again by weight.
    Children fill up in order of room per weight, so running sums in that order
    tell who is full, and the rest divide what is left.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(*parent)
    df = nodes.select(
        "*",
        (F.sum("weight").over(group) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))).alias("open_weight"),
        F.coalesce(F.sum("room").over(before), F.lit(0.0)).alias("taken"),
    )
    full = F.col("taken") + F.col("room") / F.col("weight") * F.col("open_weight") <= F.col("budget")
    df = df.withColumn("full", full)
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(group)
    asking = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(group)
    return df.withColumn("got", F.when(F.col("full"), F.col("room")).otherwise(left * F.col("weight") / asking)).drop(
        "open_weight", "taken", "full"
    )


def leaf_budgets(supply: DataFrame, weights: dict[str, dict], tokens: float | None = None, epochs: int = 4) -> DataFrame:
    """Tokens to take from each (domain, lang, source).

    ``supply`` has those columns and ``tokens``.  ``weights`` gives the weight
    of each value at each level; others weigh 1, and 0 leaves a value out.  ``tokens`` is the mixture's
    size (all that ``supply`` has, if not given), and no leaf is repeated more
    than ``epochs`` times.

    Budgets flow from the root down.  A subtree's room is the sum of its
    leaves', so a shortage is made good by siblings as far as they can, and
    only what they lack reaches the siblings of their parent.
    """
    leaves = supply.where("tokens > 0")
    leaves = leaves.withColumn("room", F.col("tokens") * F.lit(float(epochs)))
    for level in LEVELS:
        given = weights.get(level, {})
        weight = F.lit(1.0)
        for name, value in given.items():
            weight = F.when(F.col(level) == name, float(value)).otherwise(weight)
        leaves = leaves.withColumn(f"{level}_weight", weight).where(F.col(f"{level}_weight") > 0)
    total = leaves.agg(F.sum("tokens").cast("double").alias("budget")) if tokens is None else None
    above: list[str] = []
    budgets = None
    for level in LEVELS:
        path = [*above, level]
        nodes = leaves.groupBy(*path).agg(F.sum("room").alias("room"), F.first(f"{level}_weight").alias("weight"))
        nodes = nodes.withColumn("node", F.coalesce(F.col(level), F.lit("")))
        if budgets is None:
            size = F.lit(float(tokens)) if total is None else F.lit(total.first()["budget"] or 0.0)
            nodes = nodes.withColumn("budget", size)
        else:
            same = [nodes[c].eqNullSafe(budgets[c]) for c in above]
            nodes = nodes.join(budgets, same).select(*(nodes[c] for c in nodes.columns), budgets["got"].alias("budget"))
        budgets = stage(_shared(nodes, above).select(*path, "got"), "mixing-budgets")
        above = path
    return budgets.withColumnRenamed("got", "budget")


def mixture(
    docs: DataFrame,
    domain: Column,
    weights: dict[str, dict],
    size: Column | None = None,
    tokens: float | None = None,
    epochs: int = 4,
    seed: int = 17,
    key: str = "doc_id",
    keep: list[str] | None = None,
) -> DataFrame:
    """The rows that make up the mixture, once for each epoch they are in.

    Returns the columns ``keep`` and ``epoch`` (from 1; renamed with a leading
    underscore if taken).  Each leaf gives whole epochs while its budget lasts
    and then a prefix of the next one, read in a seeded order, up to and
    including the document that reaches the budget.  ``size`` is a document's
    number of tokens, by default its words; one without tokens weighs nothing
    and is taken where its place falls.  Rows with equal keys share a place.
    Nulls in ``lang`` or ``source`` form leaves of their own; a leaf without
    any tokens gives nothing.

    The prefix is found without putting a leaf in order: tokens are added up in
    4,096 ranges of the order's hash, and only the range where the budget ends
    is sorted.
    """
    keep = docs.columns if keep is None else keep
    leaf = [c.cast("string").alias(x) for x, c in (("domain", domain), ("lang", F.col("lang")), ("source", F.col("source")))]
    # A document's place in its leaf's partly used epoch.
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 1)
    sizes = docs.select(*leaf, (word_tokens() if size is None else size).alias("tokens"), place.alias("place"))
    sizes = stage(sizes, "mixing-sizes")
    supply = stage(sizes.groupBy(*LEVELS).agg(F.sum("tokens").cast("double").alias("tokens")), "mixing-supply")
    budgets = leaf_budgets(supply, weights, tokens, epochs)

    def on_leaf(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the leaf's columns, nulls included, and keep the left ones."""
        joined = left.join(right, [left[c].eqNullSafe(right[c]) for c in LEVELS], how)
        return joined.select(*(left[c] for c in left.columns), *(right[c] for c in right.columns if c not in LEVELS))

    plan = on_leaf(supply, budgets).withColumn("whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"))
    rest = F.greatest(F.col("budget") - F.col("whole") * F.col("tokens"), F.lit(0.0))
    plan = stage(plan.select(*LEVELS, "whole", rest.alias("rest")), "mixing-plan")

    placed = on_leaf(sizes, plan).where("tokens > 0 and rest >= 1").withColumn("bin", F.shiftrightunsigned("place", 51))
    bins = placed.groupBy(*LEVELS, "bin").agg(F.sum("tokens").alias("n"), F.first("rest").alias("most"))
    earlier = Window.partitionBy(*LEVELS).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    last = bins.where("before < most and before + n >= most")
    last = stage(last.select(*LEVELS, F.col("bin").alias("last_bin"), "before"), "mixing-last-bins")
    edge = on_leaf(placed, last).where("bin = last_bin").groupBy(*LEVELS, "place", "rest", "before").agg(F.sum("tokens").alias("n"))
    inside = Window.partitionBy(*LEVELS).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("before") + F.coalesce(F.sum("n").over(inside), F.lit(0))
    ends = edge.withColumn("reached", reached).where("reached < rest").groupBy(*LEVELS).agg(F.max("place").alias("end"))
    cuts = on_leaf(plan, stage(ends, "mixing-ends"), "left").select(*LEVELS, "whole", F.coalesce("end", F.lit(-1)).alias("end"))
    cuts = stage(cuts, "mixing-cuts")

    whole_row, at = (free_name(LEVELS, x) for x in ("whole_row", "place_in_epoch"))
    rows = docs.select(*leaf, F.struct(*keep).alias(whole_row), place.alias(at))
    copies = F.col("whole") + F.when(F.col(at) <= F.col("end"), 1).otherwise(0)
    chosen = on_leaf(rows, cuts).withColumn("copies", copies).where("copies > 0")
    return chosen.select(f"{whole_row}.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(free_name(keep, "epoch")))
