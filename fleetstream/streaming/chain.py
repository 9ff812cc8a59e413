"""The bridge and the rollup job, one after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetstream.schema import ENVELOPE_SCHEMA
from fleetstream.sinks.tables import stream_batch_table
from fleetstream.streaming.rollup import RollupRun, run_rollup_job
from fleetstream.streaming.transcode import TranscodeRun, start_transcode_job


def run_bridge_and_rollup(spark: SparkSession, frames: DataFrame, out: str, **settings) -> tuple[RollupRun, dict]:
    """Publish the binary messages available now as JSON records, then average
    them per vehicle and window.  Returns the rollup's tables and counts.

    All tables and checkpoints are in ``out``, so running it again continues
    with new messages only.  ``settings`` are those of ``run_rollup_job``.
    """
    bridge, rollup = TranscodeRun(f"{out}/bridge"), RollupRun(f"{out}/rollup")
    start_transcode_job(frames, bridge).awaitTermination()
    return rollup, run_rollup_job(spark, stream_batch_table(spark, bridge.json_table, ENVELOPE_SCHEMA), rollup, **settings)
