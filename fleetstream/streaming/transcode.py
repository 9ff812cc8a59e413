"""The bridge as a stream: binary frames in, proto3 JSON records out.

Stateless: no watermark, no window, nothing held back.  Exactly one JSON
record per (partition, offset) across restarts comes from the sinks, which
replace a retried batch's own files and skip keys an earlier batch wrote.
Undecodable frames go to a quarantine table, once each.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions.message_json import message_to_json
from fleetstream.operators.frames import decode_all
from fleetstream.operators.readings import route
from fleetstream.schema import ENVELOPE_SCHEMA
from fleetstream.sinks.console import print_messages
from fleetstream.sinks.tables import BATCH_COL, RecordTable, read_batch_table


@dataclass
class TranscodeRun:
    root: str

    @property
    def json_table(self) -> str:
        return os.path.join(self.root, "json_topic")

    @property
    def quarantine_table(self) -> str:
        return os.path.join(self.root, "frame_quarantine")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "_checkpoints", "transcode")


def transcode_writer(run: TranscodeRun, echo: bool = False):
    """``foreachBatch`` function that publishes decoded messages and sets the other
    frames aside; with ``echo``, it prints the messages that the batch published."""
    out, quarantine = RecordTable(run.json_table), RecordTable(run.quarantine_table)

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_all(batch).persist()
        try:
            good = route(decoded, F.col("reason").isNull(), "partition", "offset", "record_ts",
                         ("value", message_to_json(F.col("msg"))))
            bad = route(decoded, F.col("reason").isNotNull(), "partition", "offset", "record_ts", "value", "reason")
            out.write(good, batch_id)
            quarantine.write(bad, batch_id)
            if echo:
                published = read_batch_table(batch.sparkSession, run.json_table, keep_batch_id=True, schema=ENVELOPE_SCHEMA)
                if BATCH_COL in published.columns:  # else nothing was published yet
                    print_messages(published.where(F.col(BATCH_COL) == batch_id))
        finally:
            decoded.unpersist()

    return write


def start_transcode_job(frame_stream: DataFrame, run: TranscodeRun, available_now: bool = True, echo: bool = False):
    writer = frame_stream.writeStream.foreachBatch(transcode_writer(run, echo)).option("checkpointLocation", run.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_transcode_to_kafka(frame_stream: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """The bridge publishing to a Kafka topic: one unkeyed JSON record per
    decodable frame.  Needs the spark-sql-kafka package; the broker assigns
    partitions, offsets and record times.  Spark's Kafka sink is
    at-least-once: a batch retried after a failure can publish its records
    again, so for exactly-once output use the envelope-table form
    (``start_transcode_job``)."""
    from fleetstream.sinks.topic import kafka_sink_options

    decoded = decode_all(frame_stream)
    records = route(decoded, F.col("reason").isNull(), ("value", message_to_json(F.col("msg"))))
    return (
        records.writeStream.format("kafka")
        .options(**kafka_sink_options(bootstrap_servers, topic))
        .option("checkpointLocation", checkpoint)
        .start()
    )
