"""Late readings put back into stored windows, and windows a running job still holds."""

import json

import pytest
from pyspark.sql import functions as F

from fleetstream.operators.readings import parse_readings
from fleetstream.operators.rollup import window_averages
from fleetstream.schema import AVG_COLUMNS, ENVELOPE_SCHEMA
from fleetstream.sources.topic import stream_messages
from fleetstream.streaming import rollup as streaming
from helpers import at


def _message(offset, seconds, vehicle, speed):
    text = json.dumps({"vehicleId": vehicle, "timestamp": "2024-01-01T00:00:00", "telemetry": {"speed": speed}})
    return (0, offset, at(seconds), text)


def test_late_readings_complete_their_windows(spark, tmp_path):
    source, run = tmp_path / "in", streaming.RollupRun(str(tmp_path / "job"))
    deliveries = [
        [_message(1, 1, "A", 10.5), _message(2, 2, "B", 20), _message(3, 40, "A", 1)],
        # Late: a second reading of A's first window, a vehicle unknown so far, and a copy of an on-time record.
        [_message(4, 3, "A", 0.1), _message(5, 4, "C", 7), _message(1, 1, "A", 10.5), _message(6, 80, "B", 3)],
        [_message(7, 81, "B", 5), _message(8, 120, "A", 2)],
    ]
    waiting = []
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(str(source / f"{i}.parquet"))
        streaming.run_rollup_job(spark, stream_messages(spark, str(source), "*"), run, console=False)
        found = streaming.waiting_windows(spark, run).collect()
        waiting.append(sorted((r["vehicle_id"], int(r["window_start"].timestamp() - at(0).timestamp()), r["n"]) for r in found))
    assert waiting == [[("A", 40, 1)], [("B", 80, 1)], [("A", 120, 1)]]
    whole = window_averages(parse_readings(spark.createDataFrame(sum(deliveries, []), ENVELOPE_SCHEMA)))
    want = {(r["vehicle_id"], r["window_start"]): r for r in whole.where(F.col("window_start") < F.lit(at(115))).collect()}
    got = streaming.rollups_with_late(spark, run).collect()
    assert len(got) == len(want) == 5
    for row in got:
        same = want[row["vehicle_id"], row["window_start"]]
        assert row["n"] == same["n"] and [row[c] for c in AVG_COLUMNS] == pytest.approx([same[c] for c in AVG_COLUMNS])
