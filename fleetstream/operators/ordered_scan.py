"""Running aggregates in a long order without one task per ordered group.

A running maximum (or count) over a topic partition in offset order, or over a
vehicle's readings in time order, is naturally a window function partitioned
by the group.  That puts a whole topic partition, or a vehicle that sends a
third of all rows, into one task.  Instead the order key is cut into blocks:

1. aggregate each (group, block) to one row (a small table);
2. run the window over that small table to get, per block, the aggregate of
   all earlier blocks;
3. join it back and finish with a window partitioned by (group, block), whose
   size is bounded by the block width.

The join is a plain equi-join: adaptive execution broadcasts the block table
when it is small at run time and shuffles it otherwise.

The input is read twice (for the block table and for the rows), so it is
materialized once first; otherwise each branch would recompute it from the
raw topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.session import materialize

_AGGS = {"max": F.max, "sum": F.sum}


def exclusive_running(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value: Column,
    kind: str,
    block: Column,
    out: str,
    materialize_input: bool = True,
) -> DataFrame:
    """Add ``out``: the ``kind`` ("max" or "sum") of ``value`` over the rows of
    the same group whose integral ``order_col`` is strictly smaller.

    ``block`` must be non-decreasing in ``order_col`` within a group (for
    example ``order_col div width``).  Null when no earlier row exists (for
    "sum", 0).
    """
    agg = _AGGS[kind]
    rows = df.withColumn("_blk", block).withColumn("_v", value)
    if materialize_input:
        rows = materialize(rows)
    per_block = rows.groupBy(*group_cols, "_blk").agg(agg("_v").alias("_bv"))
    earlier_blocks = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    before_block = per_block.select(*group_cols, "_blk", agg("_bv").over(earlier_blocks).alias("_before"))
    joined = rows.join(before_block, [*group_cols, "_blk"], "left")
    earlier_rows = (
        Window.partitionBy(*group_cols, "_blk").orderBy(F.col(order_col)).rangeBetween(Window.unboundedPreceding, -1)
    )
    in_block = agg("_v").over(earlier_rows)
    if kind == "max":
        combined = F.greatest(F.col("_before"), in_block)
    else:
        combined = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(in_block, F.lit(0))
    return joined.withColumn(out, combined).drop("_blk", "_v", "_before")
