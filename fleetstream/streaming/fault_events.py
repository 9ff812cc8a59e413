"""Trouble codes as events: raised when a vehicle first reports a code, cleared
when its next report lacks it.

Reports count in the order of their record times, whatever order they arrive
in.  A report therefore waits until the watermark, the largest record time of
all accepted readings less a delay, has reached it.  One that arrives after that
can no longer be put in its place and is set aside in a table of late reports.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstream.operators.readings import accepted, parse_records
from fleetstream.sinks.tables import make_folder, path_exists, remove_folder, rename
from fleetstream.sources.topic import distinct_records

REPORTS_SCHEMA = "partition INT, offset BIGINT, record_ts TIMESTAMP, vehicle_id STRING, codes ARRAY<STRING>"
EVENTS_SCHEMA = "partition INT, offset BIGINT, code STRING, vehicle_id STRING, record_ts TIMESTAMP, event STRING"
_BLOCK_SECONDS = 3600
_ORDER = ("record_ts", "partition", "offset")


@dataclass
class FaultEventRun:
    """Where the job keeps its checkpoint and the tables of each delivery."""

    root: str

    @property
    def deliveries(self) -> str:
        return os.path.join(self.root, "deliveries")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoint")


def code_events(reports: DataFrame, before: DataFrame) -> DataFrame:
    """The codes in which each report differs from its vehicle's previous one.

    ``before`` holds each vehicle's last earlier report, if any; without one, a
    vehicle has no codes.  Reports are compared within hours, and each hour
    takes over the last codes of the one before, so a vehicle that sends much of
    the data is spread over many tasks.
    """
    rows = reports.withColumn("told", F.lit(False)).unionByName(before.withColumn("told", F.lit(True)))
    rows = rows.withColumn("block", F.floor(F.unix_seconds("record_ts") / _BLOCK_SECONDS))
    blocks = rows.groupBy("vehicle_id", "block").agg(F.max_by("codes", F.struct(*_ORDER)).alias("last"))
    carried = F.lag("last").over(Window.partitionBy("vehicle_id").orderBy("block"))
    in_block = F.lag("codes").over(Window.partitionBy("vehicle_id", "block").orderBy(*_ORDER))
    compared = rows.withColumn("in_block", in_block).join(
        blocks.select("vehicle_id", "block", carried.alias("carried")), ["vehicle_id", "block"]
    )
    previous = F.coalesce("in_block", "carried", F.array().cast("array<string>"))

    def marked(codes, event):
        return F.transform(codes, lambda c: F.struct(c.alias("code"), F.lit(event).alias("event")))

    changes = F.concat(
        marked(F.array_except("codes", previous), "raised"), marked(F.array_except(previous, F.col("codes")), "cleared")
    )
    found = compared.where(~F.col("told")).select("partition", "offset", "vehicle_id", "record_ts", F.inline(changes))
    return found.select("partition", "offset", "code", "vehicle_id", "record_ts", "event")


def _reports(envelopes: DataFrame) -> DataFrame:
    """Accepted records; ``codes`` is null where a message has no diagnostics."""
    diagnostics = F.col("msg.diagnostics")
    codes = F.coalesce(diagnostics.dtcCodes, F.array().cast("array<string>"))
    return accepted(
        parse_records(envelopes), "partition", "offset", "record_ts", ("vehicle_id", F.col("msg.vehicleId")),
        ("codes", F.when(diagnostics.isNotNull(), F.array_distinct(F.filter(codes, lambda c: c.isNotNull())))),
    )


def event_writer(run: FaultEventRun, delay_seconds: int = 5):
    """``foreachBatch`` function that writes the events of a delivery, the reports
    that still wait, and each vehicle's last codes.

    All of them appear at once, so a delivery that is tried again gives its
    events once.  What older deliveries left for the next one is removed if this
    run wrote it; their events stay.
    """
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{run.deliveries}/{batch_id}"
        if path_exists(spark, target):  # complete: it only lacks its entry in the checkpoint
            return

        def kept(table: str, schema: str) -> DataFrame:
            if not batch_id:
                return spark.createDataFrame([], schema)
            return spark.read.schema(schema).parquet(f"{run.deliveries}/{batch_id - 1}/{table}")

        part = f"{run.root}/_unfinished/{uuid.uuid4().hex}"
        arrived = _reports(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            time = F.unix_micros("record_ts")
            reached = kept("watermark", "micros BIGINT").agg(F.max("micros")).first()[0]
            newest = arrived.agg(F.max(time)).first()[0]
            known = [reached] if reached is not None else []
            known += [newest - delay_seconds * 1_000_000] if newest is not None else []
            watermark = max(known, default=None)
            spark.createDataFrame([(watermark,)], "micros BIGINT").write.parquet(f"{part}/watermark")
            late = F.coalesce(time <= F.lit(reached).cast("long"), F.lit(False))
            reports = arrived.where("codes IS NOT NULL")
            reports.where(late).write.parquet(f"{part}/late")
            reports = distinct_records(reports.where(~late).unionByName(kept("waiting", REPORTS_SCHEMA)))
            ready = F.coalesce(time <= F.lit(watermark).cast("long"), F.lit(False))
            reports.where(~ready).write.parquet(f"{part}/waiting")
            before = kept("last", REPORTS_SCHEMA)
            code_events(reports.where(ready), before).write.parquet(f"{part}/events")
            row = F.struct(*(c for c in before.columns if c != "vehicle_id"))
            last = reports.where(ready).unionByName(before).groupBy("vehicle_id").agg(F.max_by(row, F.struct(*_ORDER)).alias("row"))
            last.select("vehicle_id", "row.*").write.parquet(f"{part}/last")
        finally:
            arrived.unpersist()
        make_folder(spark, run.deliveries)
        rename(spark, part, target)
        made.append(target)
        if len(made) > 2:
            old = made.pop(0)
            for table in ("waiting", "last"):
                remove_folder(spark, f"{old}/{table}")

    return write


def start_fault_event_job(envelope_stream: DataFrame, run: FaultEventRun, delay_seconds: int = 5, available_now: bool = True):
    """Turn a stream of JSON topic records into raised and cleared codes."""
    writer = envelope_stream.writeStream.foreachBatch(event_writer(run, delay_seconds)).option("checkpointLocation", run.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _all(spark: SparkSession, run: FaultEventRun, table: str, schema: str) -> DataFrame:
    if not path_exists(spark, run.deliveries):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{run.deliveries}/*/{table}")


def fault_events(spark: SparkSession, run: FaultEventRun) -> DataFrame:
    """All events so far.  A vehicle's events for one code alternate, beginning
    with ``raised``."""
    return _all(spark, run, "events", EVENTS_SCHEMA)


def late_reports(spark: SparkSession, run: FaultEventRun) -> DataFrame:
    """Reports that arrived after the watermark had passed them."""
    return _all(spark, run, "late", REPORTS_SCHEMA)
