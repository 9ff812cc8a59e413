"""The named queries, each a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the landed tables as
``<name>.parquet``: ``vehicle_messages`` (JSON topic), ``vehicle_frames``
(binary topic), ``rollup_history`` (warehouse rollups) and
``telemetry_sink`` (the old eight-column output).  Queries that run a
streaming job or write tables keep their checkpoints and outputs in a fresh
folder under the session's ``spark.checkpoint.dir``, then return the table
read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.functions.time_buckets import utc_date
from fleetstream.operators import frames as fr
from fleetstream.operators import history as hist
from fleetstream.operators import lateness as late
from fleetstream.operators import reports as rep
from fleetstream.operators import rollup as ro
from fleetstream.operators.readings import (
    accepted,
    parse_records,
    parse_readings as _parse_readings,
    readings,
    rejected_records as _rejected_records,
    strict_readings,
)
from fleetstream.plans import jobs
from fleetstream.schema import MESSAGE_GROUPS, ROLLUP_COLUMNS
from fleetstream.session import new_work_dir
from fleetstream.sinks.snapshots import SnapshotTable
from fleetstream.sinks.tables import read_batch_table
from fleetstream.sources.topic import distinct_records as _distinct, read_frames, read_messages, read_table
from fleetstream.streaming import rollup as srl
from fleetstream.streaming import transcode as stc
from fleetstream.streaming.chain import run_bridge_and_rollup
from fleetstream.streaming.fault_events import FaultEventRun, fault_events, start_fault_event_job
from fleetstream.streaming.vehicle_state import VehicleStateRun, start_vehicle_state_job, vehicle_state
from fleetstream.sources.topic import stream_frames, stream_messages

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# The insert time that sink_rows stamps when the caller fixes the clock.
SINK_CLOCK = dt.datetime(2025, 3, 4, 0, 0, 0, tzinfo=dt.timezone.utc)


# -- shared inputs -----------------------------------------------------------

def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accepted readings of the JSON topic."""
    return _parse_readings(read_messages(spark, tables_dir))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct accepted records with their full parsed message."""
    parsed = parse_records(read_messages(spark, tables_dir))
    kept = accepted(parsed, "partition", "offset", "record_ts", "payload_ts",
                    ("vehicle_id", F.col("msg.vehicleId")), "msg")
    return _distinct(kept)


def _rollups(spark: SparkSession, tables_dir: str, window_seconds: int = 5, time_col: str = "record_ts") -> DataFrame:
    rd = readings(parse_records(read_messages(spark, tables_dir)))
    return ro.window_averages(rd, window_seconds, time_col)


def _message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed JSON topic as a file stream."""
    return stream_messages(spark, tables_dir)


def _frame_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_frames(spark, tables_dir)


# -- parsing -----------------------------------------------------------------

def topic_scan(spark, tables_dir):
    """The JSON topic from its earliest offset as envelope rows, one per record."""
    return _distinct(read_messages(spark, tables_dir))


def distinct_records(spark, tables_dir):
    """One row per (partition, offset): landing copies removed."""
    return _distinct(read_messages(spark, tables_dir))


def parse_readings(spark, tables_dir):
    """Typed readings: one per accepted record, missing metrics as 0.0."""
    return _readings(spark, tables_dir)


def rejected_records(spark, tables_dir):
    """Records that cannot become readings, with the first reason that applies."""
    return _rejected_records(read_messages(spark, tables_dir))


def parse_messages_full(spark, tables_dir):
    """The whole message of each accepted record, as it was sent."""
    return _messages(spark, tables_dir).select("partition", "offset", "record_ts", "msg.*")


def strict_parse(spark, tables_dir):
    """Readings, failing on the first rejected record."""
    return strict_readings(read_messages(spark, tables_dir))


def payload_time_parse(spark, tables_dir):
    """Per record whose value is a JSON object: the device time text and its parse."""
    from fleetstream.functions.message_json import is_single_json_value

    parsed = parse_records(read_messages(spark, tables_dir))
    is_object = (
        F.col("value").isNotNull()
        & F.json_object_keys(F.col("value")).isNotNull()
        & is_single_json_value(F.col("value"))
    )
    out = parsed.select(
        "partition", "offset", is_object.alias("_obj"),
        F.col("msg.timestamp").alias("raw"), "payload_ts",
    )
    return _distinct(out.filter("_obj").select(
        "partition", "offset", "raw", "payload_ts", F.col("payload_ts").isNotNull().alias("ok")
    ))


# -- rollups -----------------------------------------------------------------

def window_averages(spark, tables_dir):
    """Each vehicle's six means per 5-second window of record time, every window."""
    return _rollups(spark, tables_dir)


def window_averages_device_time(spark, tables_dir):
    """The same means with windows placed by the device's own time."""
    return _rollups(spark, tables_dir, time_col="payload_ts")


def window_averages_minute(spark, tables_dir):
    """The same means over one-minute windows."""
    return _rollups(spark, tables_dir, window_seconds=60)


def rollup_of_rollups(spark, tables_dir):
    """One-minute means weighted from the 5-second rollups, without rereading the topic."""
    return ro.rollup_of_rollups(_rollups(spark, tables_dir), 60)


def fleet_window_averages(spark, tables_dir):
    """Fleet-wide distinct vehicles, readings and means per 5-second window."""
    return ro.fleet_window_averages(_readings(spark, tables_dir), drop_copies=False)


def sink_rows(spark, tables_dir):
    """The eight-column warehouse row of each window, with a fixed insert time."""
    return ro.sink_rows(_rollups(spark, tables_dir), SINK_CLOCK)


def rollup_backfill(spark, tables_dir):
    """Replay the whole topic in batch; rollups partitioned by window date."""
    runs = jobs.run_backfill(spark, read_messages(spark, tables_dir), new_work_dir(spark, "rollup_backfill"))
    return jobs.stored_rollups(runs).select(*ROLLUP_COLUMNS)


def quarantine_redrive_job(spark, tables_dir):
    """The rollup table after quarantined records were recovered by wider JSON rules."""
    runs = jobs.run_backfill(spark, read_messages(spark, tables_dir), new_work_dir(spark, "quarantine_redrive_job"))
    jobs.run_redrive(runs)
    return jobs.stored_rollups(runs).select(*ROLLUP_COLUMNS, "recovered")


# -- fleet reports -----------------------------------------------------------

def vehicle_activity(spark, tables_dir):
    """Per vehicle: readings, first and last record time, active windows."""
    return rep.vehicle_activity(_readings(spark, tables_dir))


def messages_per_window(spark, tables_dir):
    """Records received, accepted and rejected per 5-second window."""
    parsed = parse_records(read_messages(spark, tables_dir)).select("partition", "offset", "record_ts", "reason")
    return rep.messages_per_window(_distinct(parsed))


def hot_vehicles(spark, tables_dir):
    """The ten vehicles sending the most readings, with their share."""
    return rep.hot_vehicles(_readings(spark, tables_dir))


def top_speed_vehicles(spark, tables_dir):
    """The ten fastest vehicles on average among those with at least 60 readings."""
    return rep.top_speed_vehicles(_readings(spark, tables_dir))


def odometer_span(spark, tables_dir):
    """Odometer extremes and their difference per vehicle."""
    return rep.odometer_span(_readings(spark, tables_dir))


def dtc_code_counts(spark, tables_dir):
    """Messages and vehicles per diagnostic trouble code."""
    return rep.dtc_code_counts(_messages(spark, tables_dir))


def speed_histogram(spark, tables_dir):
    """Readings per 10 km/h speed bin."""
    return rep.speed_histogram(_readings(spark, tables_dir))


def trip_sessions(spark, tables_dir):
    """Trips per vehicle, split at silences longer than 60 seconds."""
    return rep.trip_sessions(_readings(spark, tables_dir))


def trip_logbook(spark, tables_dir):
    """Per trip: positions, distance, top speed, braking, seat belt and trouble codes."""
    return rep.trip_logbook(_messages(spark, tables_dir))


def last_known_position(spark, tables_dir):
    """Each vehicle's latest GPS fix."""
    return rep.last_known_position(_messages(spark, tables_dir))


def clock_offset_estimate(spark, tables_dir):
    """Approximate median of record time minus device time per vehicle."""
    return rep.clock_offset_estimate(_readings(spark, tables_dir))


def event_time_repair(spark, tables_dir):
    """Each reading's device time in UTC, local times without a zone included."""
    return rep.event_time_repair(_messages(spark, tables_dir))


def approx_vehicles_per_minute(spark, tables_dir):
    """Estimated distinct vehicles and exact readings per minute."""
    return rep.approx_vehicles_per_minute(_readings(spark, tables_dir))


def reject_reason_counts(spark, tables_dir):
    """Rejected records per topic partition and reason."""
    return rep.reject_reason_counts(rejected_records(spark, tables_dir))


def duplicate_deliveries(spark, tables_dir):
    """Payloads published more than once at different offsets."""
    return rep.duplicate_deliveries(read_messages(spark, tables_dir))


def vehicle_id_variants(spark, tables_dir):
    """Ids that differ only in letter case or surrounding white space."""
    return rep.vehicle_id_variants(_readings(spark, tables_dir))


def field_presence(spark, tables_dir):
    """Share of accepted messages setting each of the 27 fields."""
    return rep.field_presence(_messages(spark, tables_dir))


def window_zscores(spark, tables_dir):
    """How far each window's engine temperature mean lies from the vehicle's own."""
    return rep.window_zscores(_rollups(spark, tables_dir))


def vehicle_daily_summary(spark, tables_dir):
    """Per vehicle and UTC day: readings, windows, means and top speed."""
    return rep.vehicle_daily_summary(_readings(spark, tables_dir))


# -- watermark replay --------------------------------------------------------

def watermark_trace(spark, tables_dir):
    """The watermark in force when each reading arrives, per partition in offset order."""
    return late.watermark_trace(_readings(spark, tables_dir))


def drop_late(spark, tables_dir):
    """Readings a 5-second watermark drops because their window had closed."""
    return late.drop_late(_readings(spark, tables_dir))


def late_row_report(spark, tables_dir):
    """Per partition: readings behind the watermark and readings dropped."""
    return late.late_row_report(_readings(spark, tables_dir))


def window_averages_on_time(spark, tables_dir):
    """Window means without the readings a record-by-record watermark drops."""
    return late.window_averages_on_time(_readings(spark, tables_dir))


def open_windows(spark, tables_dir):
    """Windows still open when input stops."""
    return late.open_windows(_readings(spark, tables_dir))


# -- warehouse table ---------------------------------------------------------

def _history(spark, tables_dir):
    return read_table(spark, tables_dir, "rollup_history")


def history_latest(spark, tables_dir):
    """The warehouse rollup table's current row per vehicle and window."""
    return hist.history_latest(_history(spark, tables_dir))


def history_rewrites(spark, tables_dir):
    """Warehouse keys written more than once, and how many versions differ."""
    return hist.history_rewrites(_history(spark, tables_dir))


def history_gap_check(spark, tables_dir):
    """Warehouse against a fresh backfill over the hours both cover."""
    return hist.history_gap_check(hist.history_latest(_history(spark, tables_dir)), _rollups(spark, tables_dir))


def rollup_upsert(spark, tables_dir):
    """Merge a fresh backfill into the warehouse table and read the table back."""
    target = new_work_dir(spark, "rollup_upsert") + "/rollups"
    jobs.create_rollup_table(_history(spark, tables_dir), target)
    jobs.run_upsert(spark, _rollups(spark, tables_dir), target, batch_id=0)
    return spark.read.parquet(target).select(*hist.HISTORY_COLUMNS)


def rollup_range_repair(spark, tables_dir, start=dt.datetime(2025, 3, 3, 1, tzinfo=dt.timezone.utc),
                        end=dt.datetime(2025, 3, 3, 2, tzinfo=dt.timezone.utc)):
    """Replay one hour of the topic into the warehouse rollups and read the table back."""
    root = new_work_dir(spark, "rollup_range_repair")
    table = SnapshotTable(spark, f"{root}/rollups", jobs.HISTORY_SCHEMA)
    table.append(hist.history_latest(_history(spark, tables_dir)).withColumn("window_date", utc_date(F.col("window_start"))))
    jobs.run_range_repair(spark, read_messages(spark, tables_dir), table, start, end, f"{root}/quarantine", batch_id=0)
    return table.read().select(*hist.HISTORY_COLUMNS)


def sink_replay_cleanup(spark, tables_dir):
    """The old sink table folded to one row per original result."""
    return hist.sink_replay_cleanup(read_table(spark, tables_dir, "telemetry_sink"))


# -- streaming jobs ----------------------------------------------------------

def _stream_to_table(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Run a streaming aggregate over everything available into a Parquet
    table (append mode, checkpointed) and read the table back."""
    root = new_work_dir(spark, purpose)
    q = (
        df.writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start(f"{root}/out")
    )
    q.awaitTermination()
    return spark.read.schema(df.schema).parquet(f"{root}/out")


def stream_window_averages(spark, tables_dir):
    """Window means from a stream, emitted once the watermark closes them."""
    return _stream_to_table(srl.stream_window_averages(_message_stream(spark, tables_dir)), spark, "stream_window_averages")


def stream_fleet_window_averages(spark, tables_dir):
    """Fleet-wide window means from a stream, emitted when windows close."""
    return _stream_to_table(
        srl.stream_fleet_window_averages(_message_stream(spark, tables_dir)), spark, "stream_fleet_window_averages"
    )


def _rollup_job(spark, tables_dir, console: bool = True):
    run = srl.RollupRun(new_work_dir(spark, "rollup_job"))
    counts = srl.run_rollup_job(spark, _message_stream(spark, tables_dir), run, console=console)
    return run, counts


def rollup_job(spark, tables_dir):
    """The streaming rollup job; returns the rollup table it wrote."""
    run, _ = _rollup_job(spark, tables_dir)
    return read_batch_table(spark, run.rollup_table).select(*ROLLUP_COLUMNS)


def fan_out_sinks(spark, tables_dir):
    """The rollup job's table sink, fed in the same batches as the console."""
    return rollup_job(spark, tables_dir)


def rollup_table_write(spark, tables_dir):
    """The rollup table partitioned by window date, as read back."""
    run, _ = _rollup_job(spark, tables_dir, console=False)
    return read_batch_table(spark, run.rollup_table).select(*ROLLUP_COLUMNS, "window_date")


def console_output(spark, tables_dir):
    """The rollup rows the job printed."""
    run, _ = _rollup_job(spark, tables_dir, console=True)
    return read_batch_table(spark, run.rollup_table).select("vehicle_id", *ro.AVG_COLUMNS)


def quarantine_job(spark, tables_dir):
    """The quarantine table written by the rollup job's second query."""
    run, _ = _rollup_job(spark, tables_dir, console=False)
    return read_batch_table(spark, run.quarantine_table, schema=QUARANTINE_SCHEMA).select(*QUARANTINE_SCHEMA.fieldNames())


def write_accounting(spark, tables_dir):
    """Counts of one rollup run: rows read, records, rejected, accepted, windows, late."""
    run, counts = _rollup_job(spark, tables_dir, console=False)
    records = _distinct(read_messages(spark, tables_dir).select("partition", "offset")).count()
    row = (
        int(counts["rows_read"]), records, int(counts["rejected"]),
        int(counts["accepted"]), int(counts["windows_written"]), int(counts["late_dropped"]),
    )
    return spark.createDataFrame(
        [row], "rows_read BIGINT, records BIGINT, rejected BIGINT, accepted BIGINT, windows_written BIGINT, late_dropped BIGINT"
    )


def vehicle_state_stream(spark, tables_dir):
    """Each vehicle's current metrics, position and trouble codes, kept by a stream."""
    run = VehicleStateRun(new_work_dir(spark, "vehicle_state_stream"))
    start_vehicle_state_job(_message_stream(spark, tables_dir), run).awaitTermination()
    return vehicle_state(spark, run)


def fault_event_stream(spark, tables_dir):
    """Trouble codes raised and cleared, as a stream finds them."""
    run = FaultEventRun(new_work_dir(spark, "fault_event_stream"))
    start_fault_event_job(_message_stream(spark, tables_dir), run).awaitTermination()
    return fault_events(spark, run)


# -- binary topic ------------------------------------------------------------

def frame_decode_errors(spark, tables_dir):
    """Binary frames that are missing or cannot be decoded."""
    return fr.frame_decode_errors(read_frames(spark, tables_dir))


def decode_frames(spark, tables_dir):
    """Every decodable binary frame once, with its decoded message."""
    return fr.decode_frames(read_frames(spark, tables_dir))


def transcode_job(spark, tables_dir):
    """The bridge in batch: binary frames to proto3 JSON records."""
    return jobs.published_json(jobs.run_transcode(spark, read_frames(spark, tables_dir), new_work_dir(spark, "transcode_job")))


def topic_publish(spark, tables_dir):
    """Publish the bridge's JSON records, unkeyed, to an envelope table and read it back."""
    from fleetstream.sinks.topic import publish_to_table

    records = transcode_job(spark, tables_dir)
    target = new_work_dir(spark, "topic_publish")
    publish_to_table(records, target)
    return spark.read.parquet(target).select("partition", "offset", "record_ts", "value")


def transcode_stream_job(spark, tables_dir):
    """The bridge as a stream, exactly one JSON record per frame."""
    run = stc.TranscodeRun(new_work_dir(spark, "transcode_stream_job"))
    stc.start_transcode_job(_frame_stream(spark, tables_dir), run).awaitTermination()
    return read_batch_table(spark, run.json_table).select("partition", "offset", "record_ts", "value")


def decode_frames_readings(spark, tables_dir):
    """Typed readings straight from binary frames."""
    return fr.decode_frames_readings(read_frames(spark, tables_dir))


def frames_rollup_job(spark, tables_dir):
    """Bridge then rollup: window means of the binary topic."""
    runs = jobs.run_frames_rollup(spark, read_frames(spark, tables_dir), new_work_dir(spark, "frames_rollup_job"))
    return jobs.stored_rollups(runs).select(*ROLLUP_COLUMNS)


def messages_to_json(spark, tables_dir):
    """Accepted messages as compact proto3 JSON."""
    return fr.messages_to_json(_messages(spark, tables_dir))


def json_round_trip(spark, tables_dir):
    """Whether each message survives JSON export and re-parse."""
    return fr.json_round_trip(_messages(spark, tables_dir))


def encode_frames(spark, tables_dir):
    """Accepted messages as canonical protobuf bytes."""
    return fr.encode_frames(_messages(spark, tables_dir))


def binary_round_trip(spark, tables_dir):
    """Whether each frame survives decode, encode and decode."""
    return fr.binary_round_trip(read_frames(spark, tables_dir))


def binary_publish_job(spark, tables_dir):
    """Accepted JSON records published in binary form, as read back."""
    return jobs.published_frames(
        jobs.run_binary_publish(spark, read_messages(spark, tables_dir), new_work_dir(spark, "binary_publish_job"))
    )


def bridge_and_rollup_run(spark, tables_dir):
    """Both streaming jobs in one run: the rollup table of the binary topic."""
    run, _ = run_bridge_and_rollup(spark, _frame_stream(spark, tables_dir), new_work_dir(spark, "bridge_and_rollup_run"))
    return read_batch_table(spark, run.rollup_table).select(*ROLLUP_COLUMNS)


def message_table_job(spark, tables_dir):
    """Every accepted message of both topics with all its fields, in one table by date."""
    runs = jobs.run_message_table(
        spark, read_messages(spark, tables_dir), read_frames(spark, tables_dir), new_work_dir(spark, "message_table_job")
    )
    columns = ["topic", "partition", "offset", "record_ts", "record_date", "vehicle_id", "payload_ts", *MESSAGE_GROUPS]
    return jobs.stored_messages(runs).select(*columns)
