"""Batch jobs that write their results: backfill, bridge, merge.

Each job reads its input once, keeps the parsed narrow projection persisted
while it feeds several outputs, and makes all of them visible at once, so a
failed job leaves no partial table.  A job that is run again takes only records
that are new to it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.functions.message_json import has_both_spellings, in_usual_form, message_to_json, with_defaults
from fleetstream.functions.time_buckets import utc_date
from fleetstream.operators.frames import decode_all, encode_frames
from fleetstream.operators.history import history_latest, merge_rollups
from fleetstream.operators.readings import parse_records, reading_columns, readings, route
from fleetstream.operators.rollup import SUMS_SCHEMA, averages_of_sums, window_averages, window_sums
from fleetstream.schema import AVG_COLUMNS, ENVELOPE_SCHEMA, FRAME_SCHEMA, MESSAGE_GROUPS, READING_COLUMNS, message_schema
from fleetstream.session import materialize
from fleetstream.sinks.runs import TopicRuns
from fleetstream.sinks.snapshots import SnapshotTable
from fleetstream.sources.topic import distinct_records


def write_partitioned(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite the partitions this result touches, keeping all others."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


REJECTS_SCHEMA = "partition INT, offset BIGINT, record_ts TIMESTAMP, value STRING, reason STRING"
FRAME_REJECTS_SCHEMA = REJECTS_SCHEMA.replace("value STRING", "value BINARY")
MESSAGES_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("payload_ts", T.TimestampType()),
    *(message_schema()[g] for g in MESSAGE_GROUPS),
    T.StructField("record_date", T.DateType()),
    T.StructField("topic", T.StringType()),
])


def _rejects(parsed: DataFrame) -> DataFrame:
    return distinct_records(route(parsed, F.col("reason").isNotNull(), "partition", "offset", "record_ts", "value", "reason"))


def run_backfill(
    spark: SparkSession, envelopes: DataFrame, out_root: str, window_seconds: int = 5, number: int | None = None
) -> TopicRuns:
    """Add the new records of a topic to the rollups and the quarantine below ``out_root``.

    The first run replays the whole topic.  A later one takes only records that
    none took before; readings of stored windows, however late, are added to
    them.  ``stored_rollups`` and ``quarantined`` read the results.  ``number`` is
    the schedule's own number of this run, by default the next one.
    """
    runs = TopicRuns(spark, out_root)
    parsed = parse_records(runs.new_records(envelopes))
    narrow = parsed.select(
        *reading_columns().values(), "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = route(narrow, F.col("reason").isNull(), *READING_COLUMNS)
        sums = window_sums(good, window_seconds).withColumn("window_date", utc_date(F.col("window_start")))
        runs.commit({"messages": narrow}, {"sums": (sums, ("window_date",)), "quarantine": (_rejects(narrow), ())}, number)
    finally:
        narrow.unpersist()
    return runs


def run_redrive(runs: TopicRuns, window_seconds: int = 5) -> int | None:
    """Recover quarantined records of ``run_backfill`` that are valid by the wider
    rules of proto3 JSON, and add their readings to the rollup.

    A record is recovered if it is accepted once its keys and numbers are in the
    usual form, unless an object in it holds both spellings of a field.  Its
    reading joins the rollup and it leaves the quarantine in the same step, so a
    job that is run again, or was broken off, counts nothing twice.  All others
    stay with their reason.  Returns the run's number, or None if no record was recovered.
    """
    value = F.col("value")
    waiting = quarantined(runs).where(~has_both_spellings(value)).withColumn("value", in_usual_form(value))
    found = readings(parse_records(waiting)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sums = window_sums(found, window_seconds).withColumns(
            {"recovered": F.col("n"), "window_date": utc_date(F.col("window_start"))}
        )
        return runs.commit({"quarantine": found}, {"sums": (sums, ("window_date",))})
    finally:
        found.unpersist()


def stored_rollups(runs: TopicRuns) -> DataFrame:
    """The rollup table of ``run_backfill``: one row for each vehicle and window,
    with the first and last run that brought it readings, and how many of these
    were recovered from the quarantine."""
    sums = runs.read("sums", SUMS_SCHEMA + ", recovered BIGINT, window_date DATE, run INT")
    recovered = F.coalesce(F.sum("recovered"), F.lit(0))
    return averages_of_sums(sums, F.min("run").alias("first_run"), F.max("run").alias("last_run"), recovered.alias("recovered"))


def quarantined(runs: TopicRuns) -> DataFrame:
    """Rejected JSON records, each once, without those recovered since."""
    return runs.new_records(runs.read("quarantine", REJECTS_SCHEMA).drop("run"), "quarantine")


def run_transcode(spark: SparkSession, frames: DataFrame, out_root: str) -> TopicRuns:
    """Decode each new binary frame once; its proto3 JSON record goes to an envelope
    table (``published_json``), an undecodable one to a quarantine table."""
    runs = TopicRuns(spark, out_root)
    decoded = decode_all(runs.new_records(frames)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = distinct_records(route(
            decoded, F.col("reason").isNull(), "partition", "offset", "record_ts",
            ("value", message_to_json(F.col("msg"))),
        ))
        runs.commit({"messages": decoded}, {"json_topic": (good, ()), "frame_quarantine": (_rejects(decoded), ())})
    finally:
        decoded.unpersist()
    return runs


def published_json(runs: TopicRuns) -> DataFrame:
    """All JSON records that ``run_transcode`` published."""
    return runs.read("json_topic", ENVELOPE_SCHEMA).drop("run")


def run_frames_rollup(spark: SparkSession, frames: DataFrame, out_root: str, window_seconds: int = 5) -> TopicRuns:
    """Both jobs chained: transcode new frames to JSON records, then add those to the rollup."""
    bridge = run_transcode(spark, frames, os.path.join(out_root, "bridge"))
    return run_backfill(spark, published_json(bridge), os.path.join(out_root, "rollup"), window_seconds)


def run_binary_publish(spark: SparkSession, envelopes: DataFrame, out_root: str) -> TopicRuns:
    """Publish each new accepted JSON record once in binary form, as protobuf bytes in
    a table with the binary topic's columns (``published_frames``); rejected
    records go to a quarantine table (``quarantined``)."""
    runs = TopicRuns(spark, out_root)
    parsed = materialize(distinct_records(parse_records(runs.new_records(envelopes)).select(
        "partition", "offset", "record_ts", "msg", "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    )))
    runs.commit({"messages": parsed}, {
        "binary_topic": (encode_frames(parsed.where("reason IS NULL")), ()),
        "quarantine": (parsed.where("reason IS NOT NULL").drop("msg"), ()),
    })
    return runs


def published_frames(runs: TopicRuns) -> DataFrame:
    """All binary records that ``run_binary_publish`` published."""
    return runs.read("binary_topic", FRAME_SCHEMA).drop("run")


def run_message_table(spark: SparkSession, messages: DataFrame, frames: DataFrame, out_root: str) -> TopicRuns:
    """Store each new accepted message of both topics with all its fields in one
    table (``stored_messages``), a folder for each UTC date of record time.

    The binary topic comes in through the bridge, so both topics follow one set
    of rules.  In a group that was sent, absent fields have their defaults; a
    group that was not sent is null.  Undecodable frames and rejected records go
    to quarantine tables.
    """
    bridge = run_transcode(spark, frames, os.path.join(out_root, "bridge"))
    runs = TopicRuns(spark, out_root)
    full = with_defaults(F.col("msg"))
    parsed = {
        topic: materialize(parse_records(runs.new_records(records, topic)).select(
            "partition", "offset", "record_ts", F.col("msg.vehicleId").alias("vehicle_id"), "payload_ts",
            *(full.getField(g).alias(g) for g in MESSAGE_GROUPS), utc_date(F.col("record_ts")).alias("record_date"),
            F.lit(topic).alias("topic"), "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        ))
        for topic, records in (("json", messages), ("binary", published_json(bridge)))
    }
    good = [distinct_records(p.where("reason IS NULL").drop("reason", "value")) for p in parsed.values()]
    bad = [_rejects(p) for p in parsed.values()]
    runs.commit(parsed, {
        "messages": (good[0].unionByName(good[1]), ("record_date", "topic")), "quarantine": (bad[0].unionByName(bad[1]), ()),
    })
    return runs


def stored_messages(runs: TopicRuns) -> DataFrame:
    """The message table of ``run_message_table``."""
    return runs.read("messages", MESSAGES_SCHEMA).drop("run")


def create_rollup_table(history: DataFrame, target: str) -> None:
    """Write the warehouse table's current rows to ``target``, a folder for each
    window date, which is the form that merges update in place."""
    dated = history_latest(history).withColumn("window_date", utc_date(F.col("window_start")))
    dated.write.partitionBy("window_date").parquet(target)


def run_upsert(spark: SparkSession, fresh: DataFrame, target: str, batch_id: int) -> None:
    """Merge fresh rollups into the warehouse table at ``target``, in place.

    Only the dates that fresh rows fall on are read and rewritten.  Spark
    replaces a date's files when all new ones are complete, so a merge that
    fails leaves the table as it was.
    """
    fresh = materialize(fresh.withColumn("window_date", utc_date(F.col("window_start"))))
    dates = [row[0] for row in fresh.select("window_date").distinct().collect()]  # one for each day
    stored = spark.read.parquet(target).where(F.col("window_date").isin(dates))
    merged = merge_rollups(stored, fresh, batch_id).withColumn("window_date", utc_date(F.col("window_start")))
    write_partitioned(merged, target, "window_date")


HISTORY_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("n", T.LongType()),
    *(T.StructField(c, T.FloatType()) for c in AVG_COLUMNS),
    T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])


def run_compaction(table: SnapshotTable) -> DataFrame:
    """Merge the small files of a rollup table's closed dates and report on each
    date: rows, readings, and files that readers saw before and see after."""
    before = table.compact().groupBy("window_date").agg(F.count(F.lit(1)).alias("files_before"))
    after = table.files().groupBy("window_date").agg(F.count(F.lit(1)).alias("files_after"))
    rows = table.read().groupBy("window_date").agg(F.count(F.lit(1)).alias("row_count"), F.sum("n").alias("readings"))
    report = materialize(rows.join(before, "window_date").join(after, "window_date"))
    table.remove_replaced()
    return report.select("window_date", "row_count", "readings", "files_before", "files_after")


def run_range_repair(
    spark: SparkSession, envelopes: DataFrame, table: SnapshotTable, start: dt.datetime, end: dt.datetime,
    quarantine: str, batch_id: int, window_seconds: int = 5,
) -> None:
    """Replay the topic records with a record time from ``start`` to ``end``
    (exclusive) and put their windows in the place of all stored ones that start
    there.  Both ends are window bounds.

    The range reaches the scan as a filter, so Parquet skips the row groups that
    cannot hold it; late records are found wherever they lie.  Only the dates of
    the range are rewritten, readers see all of the repair or nothing, and
    rejected records of the range are written to ``quarantine``.
    """
    for bound in (start, end):
        if bound.timestamp() % window_seconds:
            raise ValueError(f"{bound} is not a window bound")
    inside = F.col("record_ts") >= F.lit(start), F.col("record_ts") < F.lit(end)
    parsed = parse_records(envelopes.where(inside[0] & inside[1])).select(
        *reading_columns().values(), "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _rejects(parsed).write.mode("overwrite").parquet(quarantine)
        fresh = window_averages(route(parsed, F.col("reason").isNull(), *READING_COLUMNS), window_seconds)
        fresh = fresh.withColumns({"batch_id": F.lit(batch_id).cast("long"), "written_at": F.current_timestamp()})
        utc = dt.timezone.utc
        first, last = start.astimezone(utc).date(), (end - dt.timedelta(microseconds=1)).astimezone(utc).date()
        dates = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        started = F.col("window_start")
        kept = table.read(dates).drop("window_date").where((started < F.lit(start)) | (started >= F.lit(end)))
        rows = kept.unionByName(fresh).withColumn("window_date", utc_date(started))
        table.replace(dates, rows)
    finally:
        parsed.unpersist()
