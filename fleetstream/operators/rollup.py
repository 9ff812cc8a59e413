"""Window averages: the rollup at the heart of the ingest job.

One row per vehicle and epoch-aligned tumbling window ``[start, end)`` that
holds at least one reading: ``n`` readings and the mean of each metric,
computed in double precision and rounded once to FLOAT.  Silent windows give
no row.  The same function serves a table (every window) and a watermarked
stream (windows emitted once the watermark passes their end).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.schema import AVG_COLUMNS, METRIC_COLUMNS
from fleetstream.sources.topic import distinct_records

DEFAULT_WINDOW_SECONDS = 5
SUM_COLUMNS = tuple(f"sum_{c}" for c in METRIC_COLUMNS)
SUMS_SCHEMA = (
    "vehicle_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, n BIGINT, " + ", ".join(f"{c} DOUBLE" for c in SUM_COLUMNS)
)


def _duration(seconds: int) -> str:
    return f"{int(seconds)} seconds"


def metric_means(cast_to: str | None = "float") -> list[Column]:
    """``n`` and the six ``avg_*`` columns of a group of readings."""
    means = [F.avg(c) for c in METRIC_COLUMNS]
    if cast_to:
        means = [m.cast(cast_to) for m in means]
    return [F.count(F.lit(1)).alias("n"), *[m.alias(a) for m, a in zip(means, AVG_COLUMNS)]]


def metric_sums() -> list[Column]:
    """The six ``sum_*`` columns of a group of readings."""
    return [F.sum(c).alias(s) for c, s in zip(METRIC_COLUMNS, SUM_COLUMNS)]


def window_averages(
    readings: DataFrame,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    time_col: str = "record_ts",
    drop_copies: bool = True,
) -> DataFrame:
    """Average each vehicle's metrics per tumbling window of ``time_col``.

    ``readings`` may still hold landing copies (same ``partition, offset``).
    With ``drop_copies`` they are removed by an aggregate on the record key,
    which combines copies inside each task before its exchange, so even a
    record landed a billion times costs one row per task.  The averages are
    then a second aggregate that also combines map-side, so no single
    vehicle or window becomes a hot task.  Streams drop copies before the
    watermark instead and pass ``drop_copies=False``.
    """
    df = readings
    if drop_copies:
        df = distinct_records(df)
    df = df.withColumn("window", F.window(time_col, _duration(window_seconds)))
    agg = df.groupBy("vehicle_id", "window").agg(*metric_means())
    return agg.select(
        "vehicle_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "n",
        *AVG_COLUMNS,
    )


def rollup_of_rollups(rollups: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Roll stored window averages up to longer windows, weighting by ``n``.

    Each stored FLOAT average is taken at its exact value; the weighted mean is
    computed in double precision and rounded once to FLOAT.  The source
    windows must divide the target window for the result to equal a direct
    average.
    """
    w = F.window("window_start", _duration(window_seconds))
    sums = [F.sum(F.col(a).cast("double") * F.col("n")).alias(a) for a in AVG_COLUMNS]
    agg = rollups.groupBy("vehicle_id", w.alias("window")).agg(F.sum("n").alias("n"), *sums)
    return agg.select(
        "vehicle_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "n",
        *[(F.col(a) / F.col("n")).cast("float").alias(a) for a in AVG_COLUMNS],
    )


def window_sums(readings: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Count and metric sums of each vehicle and window: what averages are made of,
    in a form that later readings can be added to.  Copies are dropped."""
    w = F.window("record_ts", _duration(window_seconds))
    sums = distinct_records(readings).groupBy("vehicle_id", w.alias("window")).agg(
        F.count(F.lit(1)).alias("n"), *metric_sums()
    )
    return sums.select("vehicle_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n", *SUM_COLUMNS)


def averages_of_sums(sums: DataFrame, *more: Column) -> DataFrame:
    """One row of averages for each vehicle and window, whose readings may be
    spread over several rows of sums; ``more`` are further aggregates."""
    n = F.sum("n")
    means = [(F.sum(s) / n).cast("float").alias(a) for s, a in zip(SUM_COLUMNS, AVG_COLUMNS)]
    return sums.groupBy("vehicle_id", "window_start", "window_end").agg(n.alias("n"), *means, *more)


def fleet_window_averages(readings: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS, drop_copies: bool = True) -> DataFrame:
    """Fleet-wide load per window: distinct vehicles, readings, and the means of
    speed, rpm and engine temperature over readings (DOUBLE).

    Copies are dropped on the record key, which spreads evenly, and the
    per-window aggregate then combines map-side before its small exchange.
    """
    if drop_copies:
        readings = distinct_records(readings)
    w = F.window("record_ts", _duration(window_seconds))
    agg = readings.groupBy(w.alias("window")).agg(
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count(F.lit(1)).alias("n"),
        F.avg("speed").alias("avg_speed"),
        F.avg("rpm").alias("avg_rpm"),
        F.avg("engine_temp").alias("avg_engine_temp"),
    )
    return agg.select(F.col("window.start").alias("window_start"), "vehicles", "n", "avg_speed", "avg_rpm", "avg_engine_temp")


def sink_rows(rollups: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """The eight-column warehouse row: vehicleId, the six averages, insert time.

    ``clock`` fixes the insert time (for tests and replays); by default it is
    the query's current timestamp, one value for all rows of a write.
    """
    ts = F.lit(clock).cast("timestamp") if clock is not None else F.current_timestamp()
    return rollups.select(
        F.col("vehicle_id").alias("vehicleId"), *AVG_COLUMNS, ts.alias("timestamp")
    )
