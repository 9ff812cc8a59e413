"""Quarantined records recovered by the wider rules of proto3 JSON."""

import json

import pytest

from fleetstream.plans import jobs
from fleetstream.plans import queries
from helpers import at, envelopes

TIME = '"timestamp": "2024-01-01T00:00:00"'

# Texts made up for the test: (value, speed if recovered).
REJECTED = [
    ('{"vehicle_id": "A", %s, "telemetry": {"speed": "12.5"}}' % TIME, 12.5),
    ('{"vehicleId": "A", %s, "telemetry": {"speed": "-1e1", "fuel_level" : 3}}' % TIME, -10.0),
    ('{"vehicle_id":"A",%s,"driver_behavior":{"steering_angle":"4"}}' % TIME, 0.0),
    ('{"vehicle_id": "A", "vehicleId": null, %s}' % TIME, None),
    ('{"vehicle_id": "A", %s, "telemetry": {"fuel_level": 1, "fuelLevel": 2}}' % TIME, None),
    ('{"vehicleId": "A", %s, "telemetry": {"speed": "012"}}' % TIME, None),
    ('{"vehicleId": "A", %s, "telemetry": {"speed": "fast"}}' % TIME, None),
    ('{"vehicle_id": "A", "timestamp": "yesterday"}', None),
    ('{"note": "\\"vehicle_id\\": \\"A\\"", %s}' % TIME, None),
    ("", None),
    (None, None),
]


def test_recovered_readings_join_the_rollup_once(spark, tmp_path):
    plain = json.dumps({"vehicleId": "A", "timestamp": "2024-01-01T00:00:00", "telemetry": {"speed": 4}})
    rows = [(100, 1, plain), (101, 31, plain)] + [(i, 2, value) for i, (value, _) in enumerate(REJECTED)]
    runs = jobs.run_backfill(spark, envelopes(spark, rows + rows[2:4]), str(tmp_path))
    before = {r["offset"]: r["reason"] for r in jobs.quarantined(runs).collect()}
    assert sorted(before) == list(range(len(REJECTED)))
    speeds = [speed for _, speed in REJECTED if speed is not None]
    for attempt in range(2):
        assert (jobs.run_redrive(runs) is None) == bool(attempt)
        table = {r["window_start"].timestamp(): r for r in jobs.stored_rollups(runs).collect()}
        assert [(r["n"], r["recovered"]) for _, r in sorted(table.items())] == [(1 + len(speeds), len(speeds)), (1, 0)]
        assert table[at(0).timestamp()]["avg_speed"] == pytest.approx((4 + sum(speeds)) / (1 + len(speeds)))
        left = {r["offset"]: r["reason"] for r in jobs.quarantined(runs).collect()}
        assert left == {i: before[i] for i, (_, speed) in enumerate(REJECTED) if speed is None}


def test_windows_without_recovered_readings_stay(spark, sf001):
    table = queries.quarantine_redrive_job(spark, sf001)
    plain = queries.window_averages(spark, sf001).select("vehicle_id", "window_start", "n")
    kept = table.where("n > recovered").selectExpr("vehicle_id", "window_start", "n - recovered AS n")
    assert kept.exceptAll(plain).count() == plain.exceptAll(kept).count() == 0
