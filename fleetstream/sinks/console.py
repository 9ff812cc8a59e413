"""Console output: one printed line for each rollup row or published message."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame

from fleetstream.schema import AVG_COLUMNS

CONSOLE_COLUMNS = ("vehicle_id", *AVG_COLUMNS)


def format_rollup_line(row: dict) -> str:
    """``(vehicle_id, avg_speed, ..., avg_odometer)`` as one text line."""
    parts = [repr(row.get("vehicle_id"))] + [repr(row.get(c)) for c in AVG_COLUMNS]
    return "(" + ", ".join(parts) + ")"


def print_rows(df: DataFrame) -> None:
    """Print every row of ``df`` (rollup columns) to the job's standard output.

    Workers' output does not reach it, so the driver prints, holding one
    partition at a time.  Jobs with very many vehicles leave the console off.
    """
    for row in df.select(*CONSOLE_COLUMNS).toLocalIterator():
        sys.stdout.write(format_rollup_line(row.asDict()) + "\n")
    sys.stdout.flush()


def print_messages(records: DataFrame) -> None:
    """Print each JSON record with its place in the topic, ``partition:offset``, in order."""
    for row in records.select("partition", "offset", "value").orderBy("partition", "offset").toLocalIterator():
        sys.stdout.write(f"{row['partition']}:{row['offset']} {row['value']}\n")
    sys.stdout.flush()
