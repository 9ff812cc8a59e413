"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.session import new_work_dir

# Words are runs of characters other than the space and the five ASCII
# control characters from tab to carriage return.
SPACE_CLASS = r"\x20\x09-\x0D"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate once as Parquet under the shared checkpoint folder
    and read it back.

    Cuts the lineage: later steps neither recompute the rows nor depend on the
    executors that made them, and the planner knows the table's real size when
    it chooses between a broadcast and a shuffled join.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(taken, base: str) -> str:
    """A column name that clashes with none of ``taken`` (case-insensitive)."""
    used = {c.lower() for c in taken}
    name = base
    while name.lower() in used:
        name = "_" + name
    return name


def stored_row(table: DataFrame) -> Column:
    """What identifies a row of a table read from Parquet files: its file (as a
    64-bit hash of the path) and its place in there.

    Unlike a number given during a scan, it is the same in every scan, however
    the files are divided among tasks.  Other tables raise an error.
    """
    place = table.metadataColumn("_metadata")
    return F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("place"))
