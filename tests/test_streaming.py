"""The streaming rollup: emit once on the watermark, late rows, restarts."""

import datetime as dt
import os

from fleetstream.schema import ENVELOPE_SCHEMA
from fleetstream.session import new_work_dir
from fleetstream.sinks.tables import RecordTable, read_batch_table
from fleetstream.sources.topic import read_messages, stream_messages
from fleetstream.streaming import rollup as srl
from fleetstream.streaming.vehicle_state import VehicleStateRun, start_vehicle_state_job, vehicle_state

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# (seconds after T0, speed) per delivered file, one vehicle.
DELIVERIES = [[(1, 10), (4, 20)], [(9, 100)], [(2, 30)], [(10, 200)], [(3, 40)], [(3, 999)], [(11, 300)], [(3600, 0)]]


def _value(s, speed):
    return '{"vehicleId":"A","telemetry":{"speed":%s},"timestamp":"2024-01-01T00:00:00"}' % speed


def test_watermark_sequence_across_restarts(spark):
    root = new_work_dir(spark, "test-watermark")
    source = os.path.join(root, "source")
    run = srl.RollupRun(os.path.join(root, "job"))
    offset = 0
    for rows in DELIVERIES:
        env = [(0, offset + i, T0 + dt.timedelta(seconds=s), _value(s, v)) for i, (s, v) in enumerate(rows)]
        offset += len(rows)
        spark.createDataFrame(env, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        srl.run_rollup_job(spark, stream_messages(spark, source, name="*"), run, console=False)
    out = {
        int((r["window_start"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds()): (r["avg_speed"], r["n"])
        for r in read_batch_table(spark, run.rollup_table).collect()
    }
    assert out == {0: (20.0, 3), 5: (100.0, 1), 10: (250.0, 2)}
    assert read_batch_table(spark, run.rollup_table).count() == 3


def test_every_reading_is_counted_late_or_waiting(spark):
    root = new_work_dir(spark, "test-late-side")
    source = os.path.join(root, "source")
    run = srl.RollupRun(os.path.join(root, "job"))
    offset = late = 0
    again = (0, 0, T0 + dt.timedelta(seconds=1), _value(1, 10))  # the first record, landed again when its window is closed
    for i, rows in enumerate(DELIVERIES[:7]):
        env = [(0, offset + i, T0 + dt.timedelta(seconds=s), _value(s, v)) for i, (s, v) in enumerate(rows)]
        offset += len(rows)
        env += [again] if i == 5 else []
        spark.createDataFrame(env, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        # The last two deliveries arrive in one run, in micro-batches of their own.
        if i != 5:
            stream = stream_messages(spark, source, name="*", max_files_per_trigger=1)
            late += srl.run_rollup_job(spark, stream, run, console=False)["late_dropped"]
    rows = read_batch_table(spark, run.late_table).collect()
    # Deliveries 5 and 6 arrive after the watermark reached 5 s: window [0, 5) had closed.
    assert sorted(r["offset"] for r in rows) == [5, 6] and late == 2
    assert {int((r["watermark"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds()) for r in rows} == {5}
    ledger = {
        int((r["window_start"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds()): tuple(r)[2:]
        for r in srl.reading_ledger(spark, run).collect()
    }
    assert ledger == {0: (5, 3, 2, 0), 5: (1, 0, 0, 1), 10: (2, 0, 0, 2)}


def test_late_batches_read_no_more_than_early_ones(spark):
    path = new_work_dir(spark, "test-record-table")
    table = RecordTable(path, block=10)
    read = []
    for batch_id in range(12):
        # Each batch repeats the last two records of the one before.
        rows = spark.range(batch_id * 10 - 2 if batch_id else 0, batch_id * 10 + 10, numPartitions=1)
        rows = rows.selectExpr("0 AS partition", "id AS offset")
        placed = rows.selectExpr("*", "offset DIV 10 AS offset_block")
        earlier = table.earlier_keys(placed, batch_id)
        read.append(len(earlier.inputFiles()) if earlier else 0)
        assert table.write(rows, batch_id) == 10
    assert read == [0] + [1] * 11
    assert read_batch_table(spark, path).count() == 120


def test_stream_on_device_time(spark, sf001):
    from fleetstream.operators.readings import parse_records, readings
    from fleetstream.operators.rollup import window_averages
    from fleetstream.plans.queries import _stream_to_table

    streamed = _stream_to_table(
        srl.stream_window_averages(stream_messages(spark, sf001), time_col="payload_ts"), spark, "test-device-time"
    )
    batch = window_averages(readings(parse_records(read_messages(spark, sf001))), time_col="payload_ts")
    got = {(r["vehicle_id"], r["window_start"]): r["n"] for r in streamed.collect()}
    want = {(r["vehicle_id"], r["window_start"]): r["n"] for r in batch.collect()}
    # Every emitted window equals its batch value; windows after the final
    # device-time watermark stay open.
    assert got and all(want[k] == n for k, n in got.items())


def test_vehicle_state_does_not_depend_on_deliveries(spark, sf001, tmp_path):
    rows = read_messages(spark, sf001)
    shuffled = str(tmp_path / "topic.parquet")
    rows.repartition(4, "offset").write.parquet(shuffled)  # any record may come late
    states = []
    for path, name, files in ((sf001, "vehicle_messages", None), (str(tmp_path), "topic", 1)):
        run = VehicleStateRun(str(tmp_path / f"{name}-state"))
        start_vehicle_state_job(stream_messages(spark, path, name, files), run).awaitTermination()
        states.append(vehicle_state(spark, run))
    assert states[0].count() > 0 and len(os.listdir(tmp_path / "topic-state" / "versions")) == 2
    assert states[0].exceptAll(states[1]).count() == states[1].exceptAll(states[0]).count() == 0
