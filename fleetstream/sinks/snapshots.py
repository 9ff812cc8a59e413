"""A Parquet table whose readers see one snapshot: a list of data files.

Deliveries add files, repairs replace whole dates and compaction merges small
files.  Each change writes new data files first and then adds one snapshot by
renaming a folder.  Readers take the newest snapshot, so they see all of a change or
nothing, and a change that was broken off leaves only files that no snapshot
lists.  One writer works on a table at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.sinks.tables import make_folder, remove_folder, rename, subfolders

FILES_SCHEMA = "file STRING, window_date DATE, row_count BIGINT"
ROWS_PER_FILE = 1_000_000


class SnapshotTable:
    """A table below ``root`` with a folder for each ``window_date``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType) -> None:
        self.spark, self.root = spark, root
        self.schema = T.StructType([f for f in schema if f.name != "window_date"] + [T.StructField("window_date", T.DateType())])
        self._written: set[str] = set()  # data files of this object's own changes
        self._replaced: set[str] = set()

    def _newest(self) -> int:
        return max((int(name) for name in subfolders(self.spark, f"{self.root}/snapshots")), default=0)

    def files(self) -> DataFrame:
        """The data files that readers see, with their dates and numbers of rows."""
        newest = self._newest()
        if not newest:
            return self.spark.createDataFrame([], FILES_SCHEMA)
        return self.spark.read.schema(FILES_SCHEMA).parquet(f"{self.root}/snapshots/{newest}")

    def read(self, dates: list[dt.date] | None = None) -> DataFrame:
        """The table's rows, or those of some dates.  The reader keeps its
        snapshot, whatever is written meanwhile."""
        files = self.files()
        if dates is not None:
            files = files.where(F.col("window_date").isin(dates))
        return self._rows([r["file"] for r in files.select("file").collect()])

    def _rows(self, files: list[str]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], self.schema)
        # A data file lies in data/<change>/window_date=<date>/...; each change is read with its own base.
        reader = self.spark.read.schema(T.StructType([f for f in self.schema if f.name != "window_date"]))
        found = reader.option("recursiveFileLookup", True).parquet(*(f"{self.root}/data/{f}" for f in files))
        day = F.regexp_extract(F.input_file_name(), r"window_date=(\d{4}-\d\d-\d\d)/", 1)
        return found.withColumn("window_date", day.try_cast("date"))

    def _write(self, rows: DataFrame, *pieces: str) -> DataFrame:
        """Write data files; returns their list as ``files`` does."""
        change = uuid.uuid4().hex
        path = f"{self.root}/data/{change}"
        rows.write.partitionBy("window_date", *pieces).parquet(path)
        if not any(name.startswith("window_date=") for name in subfolders(self.spark, path)):
            return self.spark.createDataFrame([], FILES_SCHEMA)
        # Counting reads the files' footers only.
        stored = self.spark.read.option("recursiveFileLookup", True).schema("n INT").parquet(path)
        name = F.element_at(F.split(F.input_file_name(), "/data/"), -1)
        day = F.regexp_extract(name, r"window_date=(\d{4}-\d\d-\d\d)/", 1).try_cast("date")
        found = stored.groupBy(name.alias("file"), day.alias("window_date")).agg(F.count(F.lit(1)).alias("row_count"))
        listed = found.collect()  # one row for each new file
        self._written.update(r["file"] for r in listed)
        return self.spark.createDataFrame(listed, FILES_SCHEMA)

    def _switch(self, files: DataFrame) -> None:
        """Make ``files`` the newest snapshot."""
        part = f"{self.root}/_unfinished/{uuid.uuid4().hex}"
        files.coalesce(1).write.parquet(part)
        make_folder(self.spark, f"{self.root}/snapshots")
        rename(self.spark, part, f"{self.root}/snapshots/{self._newest() + 1}")

    def append(self, rows: DataFrame, *apart: str) -> None:
        """Add rows.  Those that differ in the columns ``apart``, which the table
        does not keep, get files of their own: one for each value and date."""
        added = self._write(rows.repartition("window_date", *apart) if apart else rows, *apart)
        self._switch(self.files().unionByName(added))

    def replace(self, dates: list[dt.date], rows: DataFrame) -> None:
        """Replace all rows of ``dates`` by ``rows``; a date without new rows becomes empty."""
        old = self.files()
        # Tasks follow the number of rows, so a large date is not written by one of them.
        added = self._write(rows)
        gone = F.col("window_date").isin(dates)
        self._replaced.update(r["file"] for r in old.where(gone).select("file").collect())
        self._switch(old.where(~gone).unionByName(added))

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
        """Merge the files of every closed date, which is each but the latest, into
        one for every started ``rows_per_file`` rows; returns the list of files
        before.  Dates that have no more files than that stay as they are.
        """
        before = self.files()
        dates = before.groupBy("window_date").agg(F.count(F.lit(1)).alias("files"), F.sum("row_count").alias("n"))
        need = F.ceil(F.col("n") / rows_per_file)
        merge = dates.where((F.col("window_date") < dates.agg(F.max("window_date")).scalar()) & (F.col("files") > need))
        merge = merge.select("window_date", need.alias("pieces")).collect()  # one row for each date
        if not merge:
            return before
        days = [r["window_date"] for r in merge]
        pieces = self.spark.createDataFrame(merge, "window_date DATE, pieces BIGINT")
        # Rows are dealt in turn, so pieces have equal sizes however often a row repeats.
        rows = self.read(days).withColumn("piece", F.monotonically_increasing_id()).join(F.broadcast(pieces), "window_date")
        rows = rows.withColumn("piece", F.col("piece") % F.col("pieces")).drop("pieces").repartition("window_date", "piece")
        added = self._write(rows, "piece")
        gone = F.col("window_date").isin(days)
        self._replaced.update(r["file"] for r in before.where(gone).select("file").collect())
        self._switch(before.where(~gone).unionByName(added))
        return before

    def remove_replaced(self) -> int:
        """Delete data files that this object wrote and later replaced; call it when
        readers of earlier snapshots are done.  Returns their number.

        Replaced files of earlier jobs stay: no snapshot from the newest on lists them.
        """
        mine = self._written & self._replaced
        for name in mine:
            remove_folder(self.spark, f"{self.root}/data/{name}")
        self._written -= mine
        self._replaced -= mine
        return len(mine)
