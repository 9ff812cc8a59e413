"""Parquet tables written one micro-batch (or one job) at a time, idempotently.

Every write of batch ``b`` goes to partitions ``.../batch_id=b`` with dynamic
partition overwrite, so a batch retried after a failure replaces its own
earlier files instead of adding a second copy.  Extra partition columns
(such as the window date) come first, so readers prune by them.

``RecordTable`` also refuses topic records that an earlier batch already
wrote: it anti-joins the batch with the keys stored for the same topic
partitions and blocks of offsets.  Each block has a folder of its own and only
those folders are listed and read, so a batch costs the same however long the
job has run.  That gives exactly-once output per record across batches and
restarts without any streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"
BLOCK_COL = "offset_block"


def _hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, whichever the cluster uses."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, fs = _hadoop_path(spark, path)
    return fs.exists(found)


def make_folder(spark: SparkSession, path: str) -> None:
    found, fs = _hadoop_path(spark, path)
    fs.mkdirs(found)


def rename(spark: SparkSession, path: str, new: str) -> None:
    found, fs = _hadoop_path(spark, path)
    if not fs.rename(found, _hadoop_path(spark, new)[0]):
        raise OSError(f"cannot rename {path} to {new}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself made earlier in this run."""
    found, fs = _hadoop_path(spark, path)
    fs.delete(found, True)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    found, fs = _hadoop_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(found)] if fs.exists(found) else []


def read_batch_table(spark: SparkSession, path: str, keep_batch_id: bool = False, schema=None) -> DataFrame:
    """Read a batch table back; with ``schema``, a table no batch has written
    to yet reads as empty."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if schema is not None and not path_exists(spark, path):
        df = spark.createDataFrame([], schema)
    else:
        df = reader.parquet(path)
    return df.drop(BLOCK_COL) if keep_batch_id else df.drop(BATCH_COL, BLOCK_COL)


def stream_batch_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A record table as a stream, from its first batch."""
    make_folder(spark, path)
    stored = T.StructType([*schema.fields, *(T.StructField(c, T.LongType()) for c in (BLOCK_COL, BATCH_COL))])
    return spark.readStream.schema(stored).parquet(path).select(*schema.fieldNames())


class BatchTable:
    """A Parquet table appended to by batches, replace-on-retry per batch."""

    def __init__(self, path: str, key_cols=(), partition_cols=()):
        self.path = path
        self.key_cols = list(key_cols)
        self.partition_cols = list(partition_cols)

    def _new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.dropDuplicates(self.key_cols) if self.key_cols else batch

    def write(self, batch: DataFrame, batch_id: int) -> int:
        """Write one batch; returns the number of rows written."""
        rows = self._new_rows(batch, batch_id)
        # The row count comes from an observation on the write itself, so
        # reporting it costs no second pass over the batch.
        written = Observation(f"written_{batch_id}")
        out = rows.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).observe(written, F.count(F.lit(1)).alias("n"))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_cols, BATCH_COL)
            .parquet(self.path)
        )
        return int(written.get.get("n", 0))

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        return read_batch_table(spark, self.path, schema=schema)


class RecordTable(BatchTable):
    """Topic records, each (partition, offset) written once by whichever batch
    has it first.  ``block`` offsets share a folder."""

    def __init__(self, path: str, block: int = 1 << 20):
        super().__init__(path, ("partition", "offset"), ("partition", BLOCK_COL))
        self.block = block

    def earlier_keys(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Keys that earlier batches stored where this batch's records belong."""
        spark = batch.sparkSession
        # One row for each topic partition and block that the batch touches.
        places = batch.select("partition", BLOCK_COL).distinct().dropna().collect()
        folders = [f"{self.path}/partition={r[0]}/{BLOCK_COL}={r[1]}" for r in places]
        folders = [f for f in folders if path_exists(spark, f)]
        if not folders:
            return None
        stored = spark.read.schema(f"partition INT, offset BIGINT, {BATCH_COL} BIGINT").option("basePath", self.path)
        return stored.parquet(*folders).where(F.col(BATCH_COL) < batch_id).select(*self.key_cols)

    def _new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        placed = batch.withColumn(BLOCK_COL, F.floor(F.col("offset") / F.lit(self.block)).cast("long"))
        rows = super()._new_rows(placed, batch_id)
        earlier = self.earlier_keys(placed, batch_id)
        return rows if earlier is None else rows.join(earlier, self.key_cols, "left_anti")
