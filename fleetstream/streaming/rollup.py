"""The streaming rollup job: parse once, then rollup, quarantine, late rows.

The job is staged.  A parse query reads the topic, parses every record once,
decides which readings are late, and adds one folder for each delivery to a
Parquet table.  Two queries stream from that table with their own
checkpoints: the rollup takes the readings that are on time, and the other
sets rejected records and late readings aside.  Neither parses JSON again,
which is the dominant cost.

A reading is late if its window ends at or before the watermark of its
delivery: the largest reading time of all earlier deliveries minus the delay.
The rollup's own watermark never runs ahead of that one, so it drops nothing
itself, and each reading is counted, waits in an open window or is set aside.

Readings are watermarked on record time (largest record time minus the
delay) after rejects are split off, so a bad record never moves the
watermark.  Landing copies are dropped on (window, partition, offset): the
window column carries the event-time watermark, so the dedup state is evicted
with the window and only readings of closed windows count as late, exactly as
in the aggregate.  Windows are emitted once, in append mode, when the
watermark passes their end.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import threading
import uuid
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQueryListener

from fleetstream.functions.time_buckets import utc_date
from fleetstream.operators.readings import parse_records, reading_columns, readings
from fleetstream.operators.rollup import SUM_COLUMNS, SUMS_SCHEMA, averages_of_sums, metric_means, metric_sums, sink_rows, window_sums
from fleetstream.schema import AVG_COLUMNS, READING_COLUMNS
from fleetstream.sinks.console import print_rows
from fleetstream.sinks.tables import BatchTable, RecordTable, make_folder, path_exists, read_batch_table, rename

DEFAULT_WINDOW_SECONDS = 5
DEFAULT_DELAY_SECONDS = 5


def windowed_readings(
    reading_stream: DataFrame, window_seconds: int, delay_seconds: int, time_col: str = "record_ts"
) -> DataFrame:
    """Watermarked readings with their event-time ``window``; copies dropped.

    ``time_col`` is the record time by default; ``payload_ts`` windows on the
    device's own time instead.
    """
    wm = reading_stream.withWatermark(time_col, f"{delay_seconds} seconds")
    wm = wm.withColumn("window", F.window(time_col, f"{window_seconds} seconds"))
    return wm.dropDuplicates(["window", "partition", "offset"])


def stream_window_averages(
    envelope_stream: DataFrame,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
    time_col: str = "record_ts",
) -> DataFrame:
    """Per vehicle and window averages of a stream of JSON topic records."""
    rd = windowed_readings(readings(parse_records(envelope_stream)), window_seconds, delay_seconds, time_col)
    agg = rd.groupBy("vehicle_id", "window").agg(*metric_means())
    return agg.select(
        "vehicle_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "n",
        *AVG_COLUMNS,
    )


def stream_fleet_window_averages(
    envelope_stream: DataFrame,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
) -> DataFrame:
    """Fleet-wide per-window load and means, emitted when windows close.

    Distinct vehicles are counted in two stateful steps (vehicle per window,
    then windows), since a streaming aggregate cannot count distinct values.
    """
    rd = windowed_readings(readings(parse_records(envelope_stream)), window_seconds, delay_seconds)
    per_vehicle = rd.groupBy("window", "vehicle_id").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("speed").alias("s_speed"),
        F.sum("rpm").alias("s_rpm"),
        F.sum("engine_temp").alias("s_temp"),
    )
    fleet = per_vehicle.groupBy("window").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.sum("k").alias("n"),
        F.sum("s_speed").alias("s_speed"),
        F.sum("s_rpm").alias("s_rpm"),
        F.sum("s_temp").alias("s_temp"),
    )
    return fleet.select(
        F.col("window.start").alias("window_start"),
        "vehicles",
        "n",
        (F.col("s_speed") / F.col("n")).alias("avg_speed"),
        (F.col("s_rpm") / F.col("n")).alias("avg_rpm"),
        (F.col("s_temp") / F.col("n")).alias("avg_engine_temp"),
    )


@dataclass
class RollupRun:
    """Where one rollup job keeps its tables and checkpoints, and what it counted."""

    root: str
    batches: list = field(default_factory=list)
    quarantined: int = 0
    late: int = 0

    @property
    def rollup_table(self) -> str:
        return os.path.join(self.root, "rollups")

    @property
    def sink_table(self) -> str:
        return os.path.join(self.root, "sink_rows")

    @property
    def quarantine_table(self) -> str:
        return os.path.join(self.root, "quarantine")

    @property
    def parsed_table(self) -> str:
        return os.path.join(self.root, "parsed")

    @property
    def parse_checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoints", "parse")

    @property
    def accounting_table(self) -> str:
        return os.path.join(self.root, "accounting")

    @property
    def late_table(self) -> str:
        return os.path.join(self.root, "late_readings")

    @property
    def newest_times(self) -> str:
        return os.path.join(self.root, "_newest_times")

    @property
    def delivery_hours(self) -> str:
        return os.path.join(self.root, "_delivery_hours")

    @property
    def rollup_checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoints", "rollup")

    @property
    def quarantine_checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoints", "quarantine")


def rollup_tables(run: RollupRun) -> tuple[BatchTable, BatchTable]:
    rollups = BatchTable(run.rollup_table, key_cols=("vehicle_id", "window_start"), partition_cols=("window_date",))
    sink = BatchTable(run.sink_table, partition_cols=())
    return rollups, sink


def fan_out_writer(run: RollupRun, console: bool = True, clock: dt.datetime | None = None):
    """``foreachBatch`` function: each emitted batch goes to the rollup table,
    the eight-column sink table and the console, computed once (persisted)."""
    rollups, sink = rollup_tables(run)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            written = rollups.write(batch.withColumn("window_date", utc_date(F.col("window_start"))), batch_id)
            sink.write(sink_rows(batch, clock), batch_id)
            if console:
                print_rows(batch)
            run.batches.append({"batch_id": batch_id, "windows_written": written})
        finally:
            batch.unpersist()

    return write


def on_time_records(spark: SparkSession, run: RollupRun, rows: DataFrame) -> DataFrame:
    """Keys of the stored readings that were on time, from the deliveries with
    records of the same hours as ``rows``.  Copies of a record have its time,
    so their first one is in these deliveries, however many there are in all."""
    hours = [r[0] for r in rows.select(_hour()).distinct().collect()]
    folders = [f for f in (f"{run.delivery_hours}/hour={h}" for h in hours) if path_exists(spark, f)]
    deliveries = []
    if folders:
        found = spark.read.schema("batch_id BIGINT").option("basePath", run.delivery_hours).parquet(*folders)
        deliveries = [f"{run.parsed_table}/delivery-{r[0]}" for r in found.select("batch_id").distinct().collect()]
    deliveries = [d for d in deliveries if path_exists(spark, d)]
    if not deliveries:
        return rows.limit(0).select("partition", "offset")
    stored = spark.read.schema(PARSED_SCHEMA).parquet(*deliveries)
    return stored.filter("reason IS NULL AND watermark IS NULL").select("partition", "offset")


def _hour() -> Column:
    return F.floor(F.unix_seconds("record_ts") / 3600).alias("hour")


def set_aside_writer(run: RollupRun):
    """``foreachBatch`` function that sends rejected records to the quarantine
    and late readings to the side table, each record once."""
    rejects, late = RecordTable(run.quarantine_table), RecordTable(run.late_table)
    key = ["partition", "offset"]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            bad = batch.filter(F.col("reason").isNotNull()).select(*key, "record_ts", "value", "reason")
            run.quarantined += rejects.write(bad, batch_id)
            rows = batch.filter(F.col("reason").isNull()).select(*LATE_SCHEMA.fieldNames())
            if not rows.isEmpty():
                # A record landed again after its window closed was counted the first time.
                on_time = on_time_records(batch.sparkSession, run, rows)
                run.late += late.write(rows.join(on_time, key, "left_anti"), batch_id)
        finally:
            batch.unpersist()

    return write


PARSED_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("payload_ts", T.TimestampType()),
    *[T.StructField(c, T.FloatType()) for c in READING_COLUMNS[5:]],
    T.StructField("window_start", T.TimestampType()),
    T.StructField("watermark", T.TimestampType()),  # of late readings only
    T.StructField("reason", T.StringType()),
    T.StructField("value", T.StringType()),  # of rejected records only
])
LATE_SCHEMA = T.StructType(PARSED_SCHEMA.fields[:-2])


def newest_time(spark: SparkSession, run: RollupRun, batch_id: int) -> int | None:
    """The largest reading time, in microseconds, up to and including a batch."""
    if batch_id < 0:
        return None
    return spark.read.schema("newest BIGINT").parquet(f"{run.newest_times}/{batch_id}").first()[0]


def parse_writer(run: RollupRun, window_seconds: int, delay_seconds: int, time_col: str):
    """``foreachBatch`` function that adds a delivery to the parsed table.

    A delivery appears under its final name when it is complete.  One repeated
    after a failure is left as it is, since the same records give the same rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{run.parsed_table}/delivery-{batch_id}"
        if path_exists(spark, target):
            return
        before = newest_time(spark, run, batch_id - 1)
        size = window_seconds * 1_000_000
        time = F.unix_micros(time_col)
        start = F.floor(time / F.lit(size)).cast("long") * F.lit(size)
        closed = F.lit(None if before is None else before - delay_seconds * 1_000_000).cast("long")
        good = F.col("reason").isNull()
        rows = batch.withColumn("window_start", F.timestamp_micros(start)).withColumn(
            "watermark", F.when(good & (start + F.lit(size) <= closed), F.timestamp_micros(closed))
        )
        seen = Observation()
        rows = rows.select(*PARSED_SCHEMA.fieldNames()).observe(seen, F.max(F.when(good, time)).alias("newest"))
        part = f"{run.root}/_unfinished/{uuid.uuid4().hex}"
        rows.write.parquet(part)
        newest = max((t for t in (before, seen.get["newest"]) if t is not None), default=None)
        mark = spark.createDataFrame([(newest,)], "newest BIGINT").coalesce(1)
        mark.write.mode("overwrite").parquet(f"{run.newest_times}/{batch_id}")
        hours = spark.read.schema(PARSED_SCHEMA).parquet(part).filter("reason IS NULL").select(_hour()).distinct()
        BatchTable(run.delivery_hours, partition_cols=("hour",)).write(hours.withColumn("delivery", F.lit(batch_id)), batch_id)
        make_folder(spark, run.parsed_table)
        rename(spark, part, target)

    return write


def start_parse_stage(
    envelope_stream: DataFrame,
    run: RollupRun,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
    time_col: str = "record_ts",
    available_now: bool = True,
):
    """Parse every record once and append it to the run's parsed table.

    Accepted and rejected records both land there: the reading columns
    (missing metrics as 0.0), the window, the watermark if the reading is late,
    the reject reason, and the raw value for rejects only.
    """
    parsed = parse_records(envelope_stream).observe("records_in", F.count(F.lit(1)).alias("rows_read"))
    staged = parsed.select(
        *reading_columns().values(),
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
    )
    writer = staged.writeStream.foreachBatch(parse_writer(run, window_seconds, delay_seconds, time_col)).option(
        "checkpointLocation", run.parse_checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def parsed_records(spark: SparkSession, run: RollupRun) -> DataFrame:
    """The run's parsed table as it stands."""
    return spark.read.schema(PARSED_SCHEMA).option("recursiveFileLookup", True).parquet(run.parsed_table)


def parsed_stream(spark: SparkSession, run: RollupRun) -> DataFrame:
    """The run's parsed table as a stream."""
    make_folder(spark, run.parsed_table)
    return spark.readStream.schema(PARSED_SCHEMA).option("recursiveFileLookup", True).parquet(run.parsed_table)


def reading_stream(spark: SparkSession, run: RollupRun) -> DataFrame:
    """The readings that are on time."""
    on_time = parsed_stream(spark, run).filter("reason IS NULL AND watermark IS NULL")
    return on_time.select(*READING_COLUMNS)


def start_downstream(
    spark: SparkSession,
    run: RollupRun,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
    console: bool = True,
    available_now: bool = True,
    clock: dt.datetime | None = None,
    time_col: str = "record_ts",
):
    """Start the rollup query and the one that sets records aside on the parsed table.

    Each has its own checkpoint; the second never touches the rollup's
    watermark or state, and rejects never reach the watermark.
    """
    rd = windowed_readings(reading_stream(spark, run), window_seconds, delay_seconds, time_col)
    rd = rd.observe("readings", F.count(F.lit(1)).alias("accepted"))
    agg = rd.groupBy("vehicle_id", "window").agg(F.count(F.lit(1)).alias("n"), *metric_sums()).select(
        "vehicle_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n",
        *((F.col(s) / F.col("n")).cast("float").alias(a) for s, a in zip(SUM_COLUMNS, AVG_COLUMNS)), *SUM_COLUMNS,
    )
    writer = agg.writeStream.outputMode("append").foreachBatch(fan_out_writer(run, console, clock))
    writer = writer.option("checkpointLocation", run.rollup_checkpoint)
    aside = parsed_stream(spark, run).filter("reason IS NOT NULL OR watermark IS NOT NULL")
    qwriter = aside.writeStream.outputMode("append").foreachBatch(set_aside_writer(run)).option(
        "checkpointLocation", run.quarantine_checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
        qwriter = qwriter.trigger(availableNow=True)
    return writer.start(), qwriter.start()


def _parse_settings(settings: dict) -> dict:
    """Those settings of a job that its parse stage needs too."""
    return {k: v for k, v in settings.items() if k in ("window_seconds", "delay_seconds", "time_col")}


def start_rollup_job(envelope_stream: DataFrame, run: RollupRun, **kwargs):
    """Start the whole job to run continuously: parse, rollup, quarantine and late rows.

    The parse query first processes what is available, so the downstream
    queries start on a committed parsed table; then all three keep running.
    Returns the three query handles.
    """
    spark = envelope_stream.sparkSession
    kwargs["available_now"] = False
    q_parse = start_parse_stage(envelope_stream, run, **_parse_settings(kwargs), available_now=False)
    q_parse.processAllAvailable()
    return (q_parse, *start_downstream(spark, run, **kwargs))


class RunProgress(StreamingQueryListener):
    """Collects the counts of every micro-batch of the queries it sees.

    A query itself remembers only its last batches.
    """

    def __init__(self) -> None:
        self._batches: dict[str, list[dict]] = {}
        self._ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self._batches.setdefault(str(event.progress.runId), []).append(_batch_counts(json.loads(event.progress.json)))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._ended[str(event.runId)].set()

    def batches(self, query) -> list[dict]:
        """All batches of a query that has ended; its events arrive in order."""
        if not self._ended[str(query.runId)].wait(timeout=60):
            raise TimeoutError(f"the progress of query {query.runId} did not arrive")
        return self._batches.get(str(query.runId), [])


ACCOUNTING_SCHEMA = (
    "run_id STRING, stage STRING, batch_id BIGINT, rows_read BIGINT, accepted BIGINT, rejected BIGINT, "
    "late_dropped BIGINT, windows_written BIGINT"
)


def _batch_counts(progress: dict) -> dict:
    """Counts of one micro-batch from its progress report."""
    seen = progress.get("observedMetrics") or {}
    return {
        "batch_id": int(progress["batchId"]),
        "rows_read": int((seen.get("records_in") or {}).get("rows_read", 0)),
        "accepted": int((seen.get("readings") or {}).get("accepted", 0)),
    }


def run_rollup_job(spark: SparkSession, envelope_stream: DataFrame, run: RollupRun, **kwargs) -> dict:
    """Run the job over everything available now and report the counts.

    The parse stage runs first, then the other two queries.  Counts are appended
    to the run's accounting table, one row per micro-batch of each stage (parse:
    rows read; rollup: readings taken in after copies are dropped, windows
    written), and one row for the rejected records and late readings that this
    run set aside; the totals are returned, with late readings among the
    accepted ones.  They cover every batch of this
    run and none of an earlier one.
    """
    run.batches.clear()
    run.quarantined = run.late = 0
    progress = RunProgress()
    spark.streams.addListener(progress)
    try:
        q_parse = start_parse_stage(envelope_stream, run, **_parse_settings(kwargs))
        q_parse.awaitTermination()
        q_roll, q_quar = start_downstream(spark, run, **kwargs)
        q_roll.awaitTermination()
        q_quar.awaitTermination()
        parse_batches, roll_batches = progress.batches(q_parse), progress.batches(q_roll)
    finally:
        spark.streams.removeListener(progress)
    written = {b["batch_id"]: b["windows_written"] for b in run.batches}
    run_id = str(q_roll.runId)
    rows = [(run_id, "parse", b["batch_id"], b["rows_read"], 0, 0, 0, 0) for b in parse_batches]
    rows += [
        (run_id, "rollup", b["batch_id"], 0, b["accepted"], 0, 0, written.get(b["batch_id"], 0))
        for b in roll_batches
    ]
    rows.append((run_id, "set aside", -1, 0, run.late, run.quarantined, run.late, 0))
    spark.createDataFrame(rows, ACCOUNTING_SCHEMA).write.mode("append").parquet(run.accounting_table)
    return {
        "rows_read": sum(b["rows_read"] for b in parse_batches),
        "accepted": sum(b["accepted"] for b in roll_batches) + run.late,
        "late_dropped": run.late,
        "windows_written": sum(written.values()),
        "rejected": run.quarantined,
    }


def rollups_with_late(spark: SparkSession, run: RollupRun, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """The run's rollups with its late readings put back into their windows.

    The rollup table keeps the sums that its averages were made of, so a late
    reading is added to them and the result is that of a replay of all closed
    windows.  Late readings of windows that had no other open a row of their own.
    """
    emitted = read_batch_table(spark, run.rollup_table, schema=SUMS_SCHEMA).drop("window_date")
    late = read_batch_table(spark, run.late_table, schema=LATE_SCHEMA).select(*READING_COLUMNS)
    return averages_of_sums(emitted.unionByName(window_sums(late, window_seconds)))


def waiting_windows(spark: SparkSession, run: RollupRun) -> DataFrame:
    """The windows that the rollup holds open, from its state: ``vehicle_id,
    window_start, window_end, n``.  It works while the job runs, too, and shows the
    last finished micro-batch."""
    operators = spark.read.format("state-metadata").load(run.rollup_checkpoint)
    # One row for each stateful operator of the query.
    number = operators.where("operatorName = 'stateStoreSave'").agg(F.max("operatorId")).first()[0]
    state = spark.read.format("statestore").option("operatorId", number).load(run.rollup_checkpoint)
    return state.select(
        "key.vehicle_id", F.col("key.window.start").alias("window_start"), F.col("key.window.end").alias("window_end"),
        F.col("value.count").alias("n"),
    )


def reading_ledger(
    spark: SparkSession,
    run: RollupRun,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    delay_seconds: int = DEFAULT_DELAY_SECONDS,
) -> DataFrame:
    """Where the readings of each vehicle and window went.

    ``readings`` is their number, ``counted`` the number in the emitted rollup
    row, ``late`` those in the side table, and ``open`` those on time in a window
    that the final watermark has not closed.  The last three come from different
    tables and add up to the first if nothing was lost or taken twice.
    """
    key = ["vehicle_id", "window_start"]
    taken = parsed_records(spark, run).filter("reason IS NULL")
    # Of a record landed in several deliveries, the first copy's fate counts.
    records = taken.groupBy("partition", "offset", *key).agg(F.bool_or(F.col("watermark").isNull()).alias("on_time"))
    windows = records.groupBy(*key).agg(F.count(F.lit(1)).alias("readings"), F.count_if("on_time").alias("on_time"))
    emitted = read_batch_table(spark, run.rollup_table, schema=_EMITTED).groupBy(*key).agg(F.sum("n").alias("counted"))
    late = read_batch_table(spark, run.late_table, schema=LATE_SCHEMA).groupBy(*key).agg(F.count(F.lit(1)).alias("late"))
    newest = spark.read.option("recursiveFileLookup", True).schema("newest BIGINT").parquet(run.newest_times)
    closed = newest.agg(F.max("newest")).scalar() - F.lit(delay_seconds * 1_000_000)
    waits = F.unix_micros("window_start") + F.lit(window_seconds * 1_000_000) > closed
    zero = F.lit(0).cast("long")
    return windows.join(emitted, key, "left").join(late, key, "left").select(
        *key, "readings", F.coalesce("counted", zero).alias("counted"), F.coalesce("late", zero).alias("late"),
        F.when(waits, F.col("on_time")).otherwise(zero).alias("open"),
    )


_EMITTED = T.StructType([
    T.StructField("vehicle_id", T.StringType()), T.StructField("window_start", T.TimestampType()), T.StructField("n", T.LongType()),
])
