"""Output of batch jobs that run again and again over a topic, each record taken once.

A topic grows at its end and loses old records at its start, so a job that is
run on a schedule finds records it has seen before.  Each run therefore keeps a
ledger of the offsets it took, and the next run leaves them out.  A run's tables
and its ledger appear together, by renaming one folder, so a run that was broken
off leaves nothing that readers or later runs see.

The ledger has one row for each topic partition and bucket of offsets: the first
and last offset taken, and a bitmap only where some between them were not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.sinks.tables import make_folder, remove_folder, rename, subfolders

LEDGER_SCHEMA = "topic STRING, partition INT, bucket BIGINT, first BIGINT, last BIGINT, present BINARY"


def _bucket(offset: Column) -> Column:
    return F.bitmap_bucket_number(offset)


def _has_bit(bitmap: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1


def offset_ledger(records: DataFrame, topic: str) -> DataFrame:
    """The ledger of ``records``.  Tasks combine their own bitmaps first, so only
    one small row for each bucket and task is shuffled."""
    found = records.groupBy("partition", _bucket(F.col("offset")).alias("bucket")).agg(
        F.min("offset").alias("first"), F.max("offset").alias("last"),
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("offset"))).alias("present"),
    )
    whole = F.bitmap_count("present") == F.col("last") - F.col("first") + 1
    return found.select(
        F.lit(topic).alias("topic"), "partition", "bucket", "first", "last", F.when(~whole, F.col("present")).alias("present")
    )


class TopicRuns:
    """The committed runs of one job below ``root``; one job runs at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def numbers(self) -> list[int]:
        return sorted(int(name.removeprefix("run=")) for name in subfolders(self.spark, f"{self.root}/runs"))

    def read(self, table: str, schema: str | T.StructType) -> DataFrame:
        """A table as all runs left it; the column ``run`` names the run of each row."""
        files = self.spark.read.schema(schema).option("basePath", f"{self.root}/runs")
        return files.parquet(f"{self.root}/runs/run=*/table={table}").drop("table")

    def new_records(self, records: DataFrame, topic: str = "messages") -> DataFrame:
        """The records that no run took before; copies of a new one stay."""
        if not self.numbers():
            return records
        done = self.read("ledger", LEDGER_SCHEMA).where(F.col("topic") == topic)
        # A scheduled job finds the newest part of its topic, so most of the ledger is left aside.
        oldest = records.agg(F.min("offset")).first()[0]
        done = done.where(F.col("last") >= F.lit(oldest)).select(*(F.col(c).alias(f"_{c}") for c in ("partition", "bucket", "first", "last", "present")))
        offset = F.col("offset")
        taken = (
            (F.col("partition") == F.col("_partition")) & (_bucket(offset) == F.col("_bucket")) & offset.between(F.col("_first"), F.col("_last"))
            & (F.col("_present").isNull() | _has_bit(F.col("_present"), F.bitmap_bit_position(offset)))
        )
        return records.join(done, taken, "left_anti")

    def commit(self, taken: dict[str, DataFrame], tables: dict[str, tuple[DataFrame, tuple[str, ...]]], number: int | None = None) -> int | None:
        """Write the tables of a run, each with its partition columns, and the
        ledger of the records taken from each topic; then make all of them visible.

        Without new records nothing is added, unless it is the first run.  ``number``
        is the schedule's own for this run, above all earlier ones; by default
        the next one.  Returns the run's number, or None.
        """
        before = self.numbers()
        newest = max(before, default=0)
        number = newest + 1 if number is None else number
        if number <= newest:
            raise ValueError(f"run {number} is not after run {newest}")
        part = f"{self.root}/_unfinished/{uuid.uuid4().hex}"
        for topic, records in taken.items():
            offset_ledger(records, topic).write.mode("append").parquet(f"{part}/table=ledger")
        if before and self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{part}/table=ledger").isEmpty():
            remove_folder(self.spark, part)
            return None
        for name, (rows, partition_cols) in tables.items():
            rows.write.partitionBy(*partition_cols).parquet(f"{part}/table={name}")
        make_folder(self.spark, f"{self.root}/runs")
        rename(self.spark, part, f"{self.root}/runs/run={number}")
        return number
