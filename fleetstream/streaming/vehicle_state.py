"""A live table of each vehicle's current state.

Every delivery is reduced to one row for each vehicle and merged with the state
before it.  What counts is each record's own time, never its arrival, so late
records change only what they are newest in and nothing is dropped as late.
Copies of a record change nothing.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.functions.message_json import zero_filled
from fleetstream.operators.readings import accepted, parse_records
from fleetstream.sinks.tables import make_folder, path_exists, remove_folder, rename, subfolders

# Each part of the state with the record it comes from: (record_ts, partition, offset).
_KEY = "key STRUCT<record_ts: TIMESTAMP, partition: INT, offset: BIGINT>"
_PARTS = {
    "latest": "speed: FLOAT, fuel_level: FLOAT, engine_temp: FLOAT, odometer: FLOAT",
    "fix": "latitude: DOUBLE, longitude: DOUBLE",
    "codes": "dtc_codes: ARRAY<STRING>",
}
STATE_SCHEMA = "vehicle_id STRING, " + ", ".join(f"{p} STRUCT<{_KEY.replace('key ', 'key: ', 1)}, {c}>" for p, c in _PARTS.items())


@dataclass
class VehicleStateRun:
    """Where the job keeps its checkpoint and the versions of the state table."""

    root: str

    @property
    def versions(self) -> str:
        return os.path.join(self.root, "versions")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoint")


def _newest(rows: DataFrame) -> DataFrame:
    """One row for each vehicle, each part from its newest record."""
    return rows.groupBy("vehicle_id").agg(*(F.max_by(p, f"{p}.key").alias(p) for p in _PARTS))


def delivery_state(envelopes: DataFrame) -> DataFrame:
    """The newest metrics, position and trouble codes of each vehicle in a
    delivery; parts that no record has are null."""
    key = F.struct("record_ts", "partition", "offset").alias("key")
    tele, gps, diagnostics = F.col("msg.telemetry"), F.col("msg.gps"), F.col("msg.diagnostics")
    names = {"speed": "speed", "fuelLevel": "fuel_level", "engineTemp": "engine_temp", "odometer": "odometer"}
    latest = F.struct(key, *(zero_filled(tele.getField(j)).alias(c) for j, c in names.items()))
    fix = F.struct(key, gps.latitude.alias("latitude"), gps.longitude.alias("longitude"))
    no_codes = F.array().cast("array<string>")
    codes = F.struct(key, F.coalesce(diagnostics.dtcCodes, no_codes).alias("dtc_codes"))
    kept = accepted(
        parse_records(envelopes),
        ("vehicle_id", F.col("msg.vehicleId")),
        ("latest", latest),
        ("fix", F.when(gps.latitude.isNotNull() & gps.longitude.isNotNull(), fix)),
        ("codes", F.when(diagnostics.isNotNull(), codes)),
    )
    return _newest(kept)


def state_writer(run: VehicleStateRun):
    """``foreachBatch`` function that writes the state after a delivery as a new
    version.  The version before stays for readers; older ones go if this run
    made them."""
    made: dict[int, str] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{run.versions}/{batch_id}"
        if path_exists(spark, target):  # complete: it only lacks its entry in the checkpoint
            return
        state = delivery_state(batch)
        if batch_id:
            before = spark.read.schema(STATE_SCHEMA).parquet(f"{run.versions}/{batch_id - 1}")
            state = _newest(before.unionByName(state))
        part = f"{run.root}/_unfinished/{uuid.uuid4().hex}"
        state.write.parquet(part)
        make_folder(spark, run.versions)
        rename(spark, part, target)
        made[batch_id] = target
        if batch_id - 2 in made:
            remove_folder(spark, made.pop(batch_id - 2))

    return write


def start_vehicle_state_job(envelope_stream: DataFrame, run: VehicleStateRun, available_now: bool = True):
    """Keep the state table up to date with a stream of JSON topic records."""
    writer = envelope_stream.writeStream.foreachBatch(state_writer(run)).option("checkpointLocation", run.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def vehicle_state(spark: SparkSession, run: VehicleStateRun) -> DataFrame:
    """The state table's newest version: one row for each vehicle."""
    versions = [int(name) for name in subfolders(spark, run.versions)]
    if versions:
        state = spark.read.schema(STATE_SCHEMA).parquet(f"{run.versions}/{max(versions)}")
    else:
        state = spark.createDataFrame([], STATE_SCHEMA)
    return state.select(
        "vehicle_id", F.col("latest.key.record_ts").alias("last_seen"),
        "latest.speed", "latest.fuel_level", "latest.engine_temp", "latest.odometer",
        "fix.latitude", "fix.longitude", F.col("fix.key.record_ts").alias("position_ts"),
        "codes.dtc_codes", F.col("codes.key.record_ts").alias("diagnostics_ts"),
    )
