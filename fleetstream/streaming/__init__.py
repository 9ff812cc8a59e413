"""Structured Streaming jobs: the rollup, its quarantine, and the bridge.

Each job is a ``StreamingQuery`` with its own checkpoint.  Sinks are
``foreachBatch`` writers that replace their own output when a batch is
retried, so a restart on the same checkpoint repeats no window and publishes
no record twice.
"""
