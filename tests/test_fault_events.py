"""Trouble codes raised and cleared, against a plain pass over the reports."""

import json
import random

from fleetstream.plans import queries
from fleetstream.schema import ENVELOPE_SCHEMA
from fleetstream.sources.topic import stream_messages
from fleetstream.streaming.fault_events import FaultEventRun, fault_events, late_reports, start_fault_event_job
from helpers import at


def _record(offset, seconds, vehicle, codes):
    message = {"vehicleId": vehicle, "timestamp": "2024-01-01T00:00:00"}
    if codes != "none":
        message["diagnostics"] = {} if codes is None else {"dtcCodes": codes}
    return (offset % 2, offset, at(seconds), json.dumps(message))


def _expected(records, watermark):
    """Events of distinct (vehicle, seconds, partition, offset, codes) in time order."""
    now, events = {}, set()
    for seconds, part, offset, vehicle, codes in sorted(records, key=lambda r: r[:3]):
        if seconds <= watermark:
            new = {c for c in codes or () if c is not None}
            old = now.get(vehicle, set())
            events |= {(offset, c, vehicle, "raised") for c in new - old} | {(offset, c, vehicle, "cleared") for c in old - new}
            now[vehicle] = new
    return events


def _found(spark, run):
    rows = fault_events(spark, run).collect()
    found = {(r["offset"], r["code"], r["vehicle_id"], r["event"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_events_over_several_deliveries(spark, tmp_path):
    rng = random.Random(5)
    source, run = tmp_path / "in", FaultEventRun(str(tmp_path / "job"))
    records, offset = [], 0
    for delivery in range(3):
        rows = []
        for _ in range(60):
            # Out of order within a delivery, but never behind the watermark of the one before.
            seconds = delivery * 9000 + rng.randrange(0, 8990)
            codes = rng.choice(["none", None, [], ["P1"], ["P1", "P2", "P1"], [None, "p1 "]])
            vehicle = rng.choice("AAB")
            rows.append(_record(offset, seconds, vehicle, codes))
            if codes != "none":
                records.append((seconds, offset % 2, offset, vehicle, codes))
            offset += 1
        rows.append(_record(offset, delivery * 9000 + 8995, "C", "none"))
        offset += 1
        spark.createDataFrame(rows + rows[:5], ENVELOPE_SCHEMA).coalesce(1).write.parquet(str(source / f"{delivery}.parquet"))
        start_fault_event_job(stream_messages(spark, str(source), "*"), run).awaitTermination()
        assert _found(spark, run) == _expected(records, delivery * 9000 + 8990)
    assert late_reports(spark, run).count() == 0
    before = _found(spark, run)
    late = [_record(offset, 5, "A", ["P9"])]
    spark.createDataFrame(late, ENVELOPE_SCHEMA).write.parquet(str(source / "late.parquet"))
    start_fault_event_job(stream_messages(spark, str(source), "*"), run).awaitTermination()
    assert _found(spark, run) == before
    assert [r["offset"] for r in late_reports(spark, run).collect()] == [offset]


def test_events_of_the_topic_alternate(spark, sf001):
    rows = queries.fault_event_stream(spark, sf001).orderBy("record_ts", "partition", "offset").collect()
    assert rows
    last = {}
    for r in rows:
        key = (r["vehicle_id"], r["code"])
        assert last.get(key, "cleared") != r["event"]
        last[key] = r["event"]
