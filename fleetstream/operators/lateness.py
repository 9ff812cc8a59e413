"""What a watermark does to a replayed topic, stated over a table.

A streaming engine that reads a partition record by record keeps a watermark:
the largest record time seen so far minus the allowed delay.  A reading is
*late* when its window has already closed, i.e. its window ends at or before
the watermark in force when it arrives; being older than the watermark alone
is not enough.  These operators compute that watermark for every reading of
a table, replaying each topic partition alone in offset order, so drops can
be explained, counted and avoided.

The running maximum per topic partition is computed blockwise (see
``ordered_scan``), so a topic partition never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions.time_buckets import window_start
from fleetstream.operators.ordered_scan import exclusive_running
from fleetstream.operators.rollup import window_averages
from fleetstream.session import materialize

DEFAULT_DELAY_SECONDS = 5
DEFAULT_WINDOW_SECONDS = 5
# Offsets per block of the running maximum; a block bounds one task's rows.
OFFSET_BLOCK = 1 << 17


def with_watermark_column(
    readings: DataFrame, delay_seconds: int = DEFAULT_DELAY_SECONDS, offset_block: int = OFFSET_BLOCK
) -> DataFrame:
    """Add ``watermark``: max record time of earlier offsets in the partition minus the delay."""
    ts_us = F.unix_micros(F.col("record_ts"))
    scanned = exclusive_running(
        readings, ["partition"], "offset", ts_us, "max", F.floor(F.col("offset") / F.lit(offset_block)), "_max_before"
    )
    return scanned.withColumn(
        "watermark", F.timestamp_micros(F.col("_max_before") - F.lit(delay_seconds * 1_000_000))
    ).drop("_max_before")


def _late_flag(window_seconds: int):
    wstart = window_start(F.col("record_ts"), window_seconds)
    wend = wstart + F.make_dt_interval(secs=F.lit(window_seconds))
    return wstart, F.coalesce(wend <= F.col("watermark"), F.lit(False))


def watermark_trace(readings: DataFrame, delay_seconds: int = DEFAULT_DELAY_SECONDS) -> DataFrame:
    """Every reading with the watermark in force when it arrives (null for a
    partition's first reading)."""
    return with_watermark_column(readings, delay_seconds).select("partition", "offset", "record_ts", "watermark")


def drop_late(
    readings: DataFrame, delay_seconds: int = DEFAULT_DELAY_SECONDS, window_seconds: int = DEFAULT_WINDOW_SECONDS
) -> DataFrame:
    """The readings a watermark drops because their window had already closed."""
    traced = with_watermark_column(readings, delay_seconds)
    wstart, late = _late_flag(window_seconds)
    return traced.filter(late).select(
        "partition", "offset", "vehicle_id", "record_ts", wstart.alias("window_start"), "watermark"
    )


def late_row_report(
    readings: DataFrame, delay_seconds: int = DEFAULT_DELAY_SECONDS, window_seconds: int = DEFAULT_WINDOW_SECONDS
) -> DataFrame:
    """Per topic partition: readings, those behind the watermark, those dropped,
    and the largest lag (watermark + delay - record time) among those behind."""
    traced = with_watermark_column(readings, delay_seconds)
    _, late = _late_flag(window_seconds)
    behind = F.coalesce(F.col("record_ts") < F.col("watermark"), F.lit(False))
    lag_s = (
        F.unix_micros(F.col("watermark")) + F.lit(delay_seconds * 1_000_000) - F.unix_micros(F.col("record_ts"))
    ).cast("double") / F.lit(1e6)
    return traced.groupBy("partition").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(behind, 1)).alias("behind"),
        F.count(F.when(late, 1)).alias("dropped"),
        F.coalesce(F.max(F.when(behind, lag_s)), F.lit(0.0)).alias("max_lag_s"),
    )


def on_time_readings(
    readings: DataFrame, delay_seconds: int = DEFAULT_DELAY_SECONDS, window_seconds: int = DEFAULT_WINDOW_SECONDS
) -> DataFrame:
    traced = with_watermark_column(readings, delay_seconds)
    _, late = _late_flag(window_seconds)
    return traced.filter(~late).drop("watermark")


def window_averages_on_time(
    readings: DataFrame, delay_seconds: int = DEFAULT_DELAY_SECONDS, window_seconds: int = DEFAULT_WINDOW_SECONDS
) -> DataFrame:
    """Window averages as a record-at-a-time engine emits them: late readings left out."""
    return window_averages(on_time_readings(readings, delay_seconds, window_seconds), window_seconds, drop_copies=False)


def final_watermark(readings: DataFrame, delay_seconds: int = DEFAULT_DELAY_SECONDS):
    """Scalar column: the largest record time among readings minus the delay."""
    return readings.agg(
        F.max("record_ts") - F.make_dt_interval(secs=F.lit(delay_seconds))
    ).scalar()


def open_windows(
    readings: DataFrame, delay_seconds: int = DEFAULT_DELAY_SECONDS, window_seconds: int = DEFAULT_WINDOW_SECONDS
) -> DataFrame:
    """Windows still open when input stops: they end after the final watermark,
    so a stream holds them back until more data arrives.

    Readings are first reduced to one row per (vehicle, window) with its
    count and latest record time; that table is materialized once and gives
    both the final watermark and the open windows, so the readings are read
    once.
    """
    wstart = window_start(F.col("record_ts"), window_seconds)
    per_window = materialize(
        readings.groupBy("vehicle_id", wstart.alias("window_start")).agg(
            F.count(F.lit(1)).alias("n"), F.max("record_ts").alias("_last")
        )
    )
    wm = per_window.agg(F.max("_last") - F.make_dt_interval(secs=F.lit(delay_seconds))).scalar()
    wend = F.col("window_start") + F.make_dt_interval(secs=F.lit(window_seconds))
    return per_window.filter(wend > wm).select(
        "vehicle_id", "window_start", wend.alias("window_end"), "n", wm.alias("watermark")
    )
