"""The warehouse rollup table: current state, audits, comparison and merge.

The table holds one row per write of a (vehicle_id, window_start) rollup,
with the writing ``batch_id`` and ``written_at``.  Copies and later rewrites
(backfills) make several rows per key; these operators resolve them with
grouped aggregates (``max_by``), which combine map-side and therefore
tolerate a key or a vehicle with very many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.schema import AVG_COLUMNS, ROLLUP_COLUMNS
from fleetstream.session import materialize

HISTORY_COLUMNS = (*ROLLUP_COLUMNS, "batch_id", "written_at")
KEY = ("vehicle_id", "window_start")


def history_latest(history: DataFrame) -> DataFrame:
    """One row per (vehicle_id, window_start): the latest ``written_at``, then the
    larger ``batch_id``; rows still tied are identical copies."""
    others = [c for c in HISTORY_COLUMNS if c not in KEY]
    latest = history.groupBy(*KEY).agg(
        F.max_by(F.struct(*others), F.struct("written_at", "batch_id")).alias("_row")
    )
    return latest.select(*KEY, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*HISTORY_COLUMNS)


def history_rewrites(history: DataFrame) -> DataFrame:
    """Keys written more than once: number of writes, distinct versions of the
    ten value columns (nulls equal), first and last write time."""
    value_cols = ROLLUP_COLUMNS
    agg = history.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("writes"),
        F.count_distinct(F.struct(*value_cols)).alias("versions"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )
    return agg.filter(F.col("writes") >= 2)


def history_gap_check(latest: DataFrame, backfill: DataFrame) -> DataFrame:
    """Compare the warehouse with a fresh backfill on the hours both cover.

    The range runs from the earliest backfill window to the latest warehouse
    window.  One row per key found on one side only, or with different ``n``.
    """
    backfill = materialize(backfill)  # read twice: its first window, then the keys
    lo = backfill.agg(F.min("window_start")).scalar()
    hi = latest.agg(F.max("window_start")).scalar()

    def in_range(df):
        return df.filter((F.col("window_start") >= lo) & (F.col("window_start") <= hi))

    h = in_range(latest).select(*KEY, F.col("n").alias("n_history"))
    b = in_range(backfill).select(*KEY, F.col("n").alias("n_backfill"))
    both = h.join(b, list(KEY), "full_outer")
    status = (
        F.when(F.col("n_history").isNull(), F.lit("missing_in_history"))
        .when(F.col("n_backfill").isNull(), F.lit("missing_in_backfill"))
        .when(F.col("n_history") != F.col("n_backfill"), F.lit("n_differs"))
    )
    return both.select(*KEY, status.alias("status"), "n_history", "n_backfill").filter(F.col("status").isNotNull())


def merge_rollups(history: DataFrame, fresh: DataFrame, batch_id: int, written_at=None) -> DataFrame:
    """The rollup table after merging ``fresh`` rows into it.

    A fresh row replaces every stored row of its key; other keys keep their
    latest stored row.  Fresh rows get ``batch_id`` and ``written_at`` (now by
    default).  Merging the same fresh rows again gives the same rows.
    """
    ts = F.current_timestamp() if written_at is None else F.lit(written_at).cast("timestamp")
    new_rows = fresh.select(*ROLLUP_COLUMNS, F.lit(batch_id).cast("long").alias("batch_id"), ts.alias("written_at"))
    kept = history_latest(history.join(fresh.select(*KEY), list(KEY), "left_anti"))
    return kept.unionByName(new_rows)


def sink_replay_cleanup(sink: DataFrame) -> DataFrame:
    """Fold the eight-column sink table's replayed copies to one row per result.

    Rows equal in vehicleId (null matching null) and all six averages are
    copies of one window's result; keep the earliest insert time and count.
    Grouping alone takes -0.0 and 0.0 as equal; the averages' text tells them apart.
    """
    keys = ["vehicleId", *AVG_COLUMNS]
    texts = F.concat_ws(",", *(F.col(c).cast("string") for c in AVG_COLUMNS)).alias("texts")
    found = sink.groupBy("vehicleId", texts, *(F.col(c).isNull() for c in AVG_COLUMNS)).agg(
        *(F.first(c).alias(c) for c in AVG_COLUMNS), F.min("timestamp").alias("first_inserted"), F.count(F.lit(1)).alias("copies")
    )
    return found.select(*keys, "first_inserted", "copies")
