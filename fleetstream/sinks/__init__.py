"""Where results go: idempotent batch tables, the console, topics, JDBC."""

from fleetstream.sinks.tables import BatchTable, read_batch_table
from fleetstream.sinks.console import format_rollup_line, print_rows

__all__ = ["BatchTable", "read_batch_table", "format_rollup_line", "print_rows"]
