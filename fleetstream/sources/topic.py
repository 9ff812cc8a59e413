"""Topic records as envelope rows: ``partition, offset, record_ts, value``.

A record is identified by ``(partition, offset)``.  A landed topic table can
hold the same record more than once (identical rows); ``distinct_records``
keeps one.  The same envelope columns come out of every source, so the jobs
downstream do not care whether they read a table, a file stream or Kafka.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.schema import ENVELOPE_SCHEMA, FRAME_SCHEMA

MESSAGES_TABLE = "vehicle_messages"
FRAMES_TABLE = "vehicle_frames"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def _in_tasks(df: DataFrame, tasks: int | None) -> DataFrame:
    return df.repartition(tasks, "partition", "offset") if tasks else df


def read_messages(spark: SparkSession, tables_dir: str, tasks: int | None = None) -> DataFrame:
    """The landed JSON topic as envelope rows (copies not yet removed).

    ``tasks`` redistributes the raw records over that many tasks before they
    are parsed.  It helps only where a table is a few large files with few row
    groups; by default records are parsed where they are read.

    The envelope schema is fixed, so it is given rather than inferred from
    the Parquet footers on every read.
    """
    path = table_path(tables_dir, MESSAGES_TABLE)
    return _in_tasks(spark.read.schema(ENVELOPE_SCHEMA).parquet(path), tasks)


def read_frames(spark: SparkSession, tables_dir: str, tasks: int | None = None) -> DataFrame:
    """The landed binary topic as envelope rows with a BINARY value; ``tasks``
    as in ``read_messages``."""
    path = table_path(tables_dir, FRAMES_TABLE)
    return _in_tasks(spark.read.schema(FRAME_SCHEMA).parquet(path), tasks)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record ``(partition, offset)``; copies are identical rows.

    The dedup is an aggregate on the record key, which combines copies inside
    each task before its exchange, so even a record landed very many times
    costs one row per task.  It keeps the values as they are: a whole-row
    ``distinct`` would normalize ``-0.0`` to ``0.0`` in its grouping keys.
    When the rows are already hash-partitioned on the record key, no
    exchange is added.
    """
    # Copies agree on every column.  With the one text column of a reading among
    # the keys, the aggregate works on a hash table instead of sorting all rows.
    text = [c for c in ("vehicle_id",) if c in records.columns]
    return records.dropDuplicates(["partition", "offset", *text])


def _file_stream(spark: SparkSession, tables_dir: str, name: str, schema, max_files_per_trigger=None,
                 spread_to: int | None = None) -> DataFrame:
    # The path may be one file, a folder of part files, or a pattern of either.
    # Spark takes a plain path for a folder, so it is always given as a pattern.
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(os.path.join(tables_dir, f"{name}.parque[t]"))
    if spread_to:
        # Few large files per micro-batch would parse in few tasks.
        df = df.repartition(spread_to)
    return df


def stream_messages(spark: SparkSession, source_dir: str, name: str = MESSAGES_TABLE, max_files_per_trigger=None,
                    spread_to: int | None = None) -> DataFrame:
    """The JSON topic as a stream over the landed table ``<name>.parquet``: one
    file or a folder of part files.  ``name`` may be a pattern.

    Each new file is a new delivery; the first micro-batch
    takes every file present at start (unless ``max_files_per_trigger``).
    ``spread_to`` redistributes each micro-batch's rows over that many tasks
    before parsing, for deliveries of a few large files.
    """
    return _file_stream(spark, source_dir, name, ENVELOPE_SCHEMA, max_files_per_trigger, spread_to)


def stream_frames(spark: SparkSession, source_dir: str, name: str = FRAMES_TABLE, max_files_per_trigger=None,
                  spread_to: int | None = None) -> DataFrame:
    """The binary topic as a stream over landed Parquet files."""
    return _file_stream(spark, source_dir, name, FRAME_SCHEMA, max_files_per_trigger, spread_to)


def kafka_stream_options(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                         min_partitions: int | None = None, skip_lost: bool = False) -> dict:
    """Options for ``spark.readStream.format("kafka")``: one topic from the start.

    Broker and topic are settings supplied by the caller, never constants.
    ``min_partitions`` splits large topic partitions into more Spark tasks,
    so a topic with few partitions still parses on many cores.  Records that
    expired before they were read fail the query, unless ``skip_lost``.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(not skip_lost).lower(),
    }
    if min_partitions:
        opts["minPartitions"] = str(int(min_partitions))
    return opts


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, binary: bool = False, streaming: bool = True,
               skip_lost: bool = False) -> DataFrame:
    """Read a Kafka topic as envelope rows: value (text or bytes), record time,
    partition and offset; key and headers are dropped.

    Needs the spark-sql-kafka package on the classpath.
    """
    opts = kafka_stream_options(bootstrap_servers, topic, skip_lost=skip_lost)
    reader = spark.readStream if streaming else spark.read
    raw = reader.format("kafka").options(**opts).load()
    value = F.col("value") if binary else F.col("value").cast("string")
    return raw.select(
        F.col("partition"), F.col("offset"), F.col("timestamp").alias("record_ts"), value.alias("value")
    )
