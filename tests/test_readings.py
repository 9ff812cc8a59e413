"""Parsing JSON topic records: accepted readings and reject reasons."""

import math

import pytest

from fleetstream.operators.readings import parse_readings, rejected_records, strict_readings
from fleetstream.operators.rollup import window_averages
from fleetstream.operators.readings import parse_records, readings
from helpers import at, envelopes

GOOD_TS = '"timestamp":"2024-01-01T00:00:00"'

# Made-up records for the test, one per rule.
REJECT_CASES = [
    ('{"vehicleId":', "malformed"),
    ('[{"vehicleId":"A"}]', "malformed"),
    ("", "malformed"),
    (None, "malformed"),
    ('"ping"', "malformed"),
    ('42', "malformed"),
    ('{"vehicleId":"A",' + GOOD_TS + '}}', "malformed"),
    ('{"vehicleId":"A",' + GOOD_TS + '} x', "malformed"),
    ('{"vehicleId":"A","telemetry":{"speed":"55"},' + GOOD_TS + '}', "malformed"),
    ('{"vehicleId":"A","telemetry":5,' + GOOD_TS + '}', "malformed"),
    ('{"vehicleId":"A","gps":{"latitude":"north"},' + GOOD_TS + '}', "malformed"),
    ('{"vehicleId":"A","driverBehavior":{"seatbeltFastened":"yes"},' + GOOD_TS + '}', "malformed"),
    ('{"vehicleId":"A",' + GOOD_TS + '}]', "malformed"),
    ('{"vehicleId":"A",' + GOOD_TS + '}] junk', "malformed"),
    ("{'vehicleId':'A','timestamp':'2024-01-01T00:00:00'}", "malformed"),
    ('{"vehicleId":true,' + GOOD_TS + '}', "malformed"),
    ('{"vehicleId":{"a":1},' + GOOD_TS + '}', "malformed"),
    ('{"vehicleId":"A","diagnostics":{"dtcCodes":["P0301",5]},' + GOOD_TS + '}', "malformed"),
    ('{"vehicleId":"A","diagnostics":{"dtcCodes":[{"a":1}]},' + GOOD_TS + '}', "malformed"),
    ('{"vehicleId":"A","gps":{"latitude":"-INF"},' + GOOD_TS + '}', "malformed"),
    ('{"vehicleId":"A","telemetry":{"speed":"+INF"},' + GOOD_TS + '}', "malformed"),
    ('{' + GOOD_TS + '}', "missing_vehicle_id"),
    ('{"vehicle_id":"A",' + GOOD_TS + '}', "missing_vehicle_id"),
    ('{"vehicleId":null,' + GOOD_TS + '}', "missing_vehicle_id"),
    ('{"vehicleId":"A"}', "bad_timestamp"),
    ('{"vehicleId":"A","timestamp":"12:00:00"}', "bad_timestamp"),
    ('{"vehicleId":"A","timestamp":"2024-02-30T00:00:00"}', "bad_timestamp"),
    ('{"vehicleId":"A","timestamp":"1704067200"}', "bad_timestamp"),
    ('{"vehicleId":"A","timestamp":" 2024-01-01T00:00:00"}', "bad_timestamp"),
    ('{"vehicleId":"A","timestamp":"2024"}', "bad_timestamp"),
    ('{"vehicleId":"A","telemetry":{"speed":"NaN"},' + GOOD_TS + '}', "non_finite_metric"),
    ('{"vehicleId":"A","telemetry":{"rpm":"Infinity"},' + GOOD_TS + '}', "non_finite_metric"),
    ('{"vehicleId":"A","telemetry":{"odometer":"-Infinity"},' + GOOD_TS + '}', "non_finite_metric"),
]

ACCEPT_CASES = [
    ('{"vehicleId":"A","telemetry":null,' + GOOD_TS + '}', "A", at(0)),
    ('{"vehicleId":"A","timestamp":"2024-01-01T00:00:00Z"}', "A", at(0)),
    ('{"vehicleId":"A","timestamp":"2024-01-01T02:00:00+02:00"}', "A", at(0)),
    ('{"vehicleId":"A","timestamp":"2024-01-01"}', "A", at(0)),
    ('{"vehicleId":"A","timestamp":"2024-01-01T00:00:00.250"}', "A", at(0.25)),
    ('{"vehicleId":794,' + GOOD_TS + '}', "794", at(0)),
    ('{"vehicleId":"true","diagnostics":{"dtcCodes":["5","[a]",null]},' + GOOD_TS + '}', "true", at(0)),
    ('{"vehicleId":" a1 ","firmwareVersion":"7.3",' + GOOD_TS + '}', " a1 ", at(0)),
    ('{\n  "vehicleId": "A",\n  "telemetry": {"speed": 5.5, "rpm": null},\n  ' + GOOD_TS + '\n}\n', "A", at(0)),
]


def test_each_reject_reason(spark):
    rows = [(i, 0, v) for i, (v, _) in enumerate(REJECT_CASES)]
    got = {r["offset"]: r["reason"] for r in rejected_records(envelopes(spark, rows)).collect()}
    want = {i: reason for i, (_, reason) in enumerate(REJECT_CASES)}
    assert got == want
    assert parse_readings(envelopes(spark, rows)).count() == 0


def test_accepted_shapes(spark):
    rows = [(i, 0, v) for i, (v, _, _) in enumerate(ACCEPT_CASES)]
    got = {r["offset"]: r for r in parse_readings(envelopes(spark, rows)).collect()}
    assert len(got) == len(ACCEPT_CASES)
    for i, (_, vid, ts) in enumerate(ACCEPT_CASES):
        assert got[i]["vehicle_id"] == vid
        assert got[i]["payload_ts"].replace(tzinfo=None) == ts.replace(tzinfo=None)
    assert got[8]["speed"] == 5.5 and got[8]["rpm"] == 0.0 and got[0]["fuel_level"] == 0.0


def test_golden_rollup(spark):
    rows = [
        (0, 0, '{"vehicleId":"A","telemetry":{"speed":40,"fuelLevel":50,"batteryVoltage":12.6},"timestamp":"2024-01-01T00:00:00"}'),
        (1, 4.999, '{"vehicleId":"A","telemetry":{"speed":60,"batteryVoltage":12.6},"timestamp":"2024-01-01T00:00:04"}'),
        (2, 5, '{"vehicleId":"A","telemetry":{"speed":110},"timestamp":"2024-01-01T00:00:04"}'),
        (3, 6, '{"vehicleId":"B","gps":{"latitude":1.5},"extra":1,"timestamp":"2024-01-01T00:00:06"}'),
        (4, 15, '{"vehicleId":"B","telemetry":{"speed":30},"timestamp":"2024-01-01T00:00:15"}'),
        (5, 15, '{"vehicleId":"B","telemetry":{"speed":30},"timestamp":"2024-01-01T00:00:15"}'),
        (6, 16, '{"vehicleId":"B","telemetry":{"speed":40},"timestamp":"2024-01-01T00:00:16"}'),
        (6, 16, '{"vehicleId":"B","telemetry":{"speed":40},"timestamp":"2024-01-01T00:00:16"}'),  # landed twice
    ]
    env = envelopes(spark, rows)
    got = {
        (r["vehicle_id"], r["window_start"].replace(tzinfo=None)): r
        for r in window_averages(readings(parse_records(env))).collect()
    }
    a0, a5, b5, b15 = (got[(v, at(s).replace(tzinfo=None))] for v, s in [("A", 0), ("A", 5), ("B", 5), ("B", 15)])
    assert len(got) == 4
    assert (a0["n"], a0["avg_speed"], a0["avg_fuel_level"]) == (2, 50.0, 25.0)
    assert a0["avg_battery_voltage"] == pytest.approx(12.600000381469727, abs=0)
    assert (a5["n"], a5["avg_speed"], a5["avg_battery_voltage"]) == (1, 110.0, 0.0)
    assert (b5["n"], b5["avg_speed"]) == (1, 0.0)
    assert b15["n"] == 3 and b15["avg_speed"] == pytest.approx(33.33333206176758, abs=0)
    device = {
        (r["vehicle_id"], r["window_start"].replace(tzinfo=None)): r
        for r in window_averages(readings(parse_records(env)), time_col="payload_ts").collect()
    }
    a = device[("A", at(0).replace(tzinfo=None))]
    assert (a["n"], a["avg_speed"]) == (3, 70.0)


def test_strict_parse_fails_with_record_identity(spark):
    rows = [(7, 0, '{"vehicleId":"A",' + GOOD_TS + '}'), (8, 0, '{"vehicleId":')]
    with pytest.raises(Exception, match=r"offset=8 reason=malformed"):
        strict_readings(envelopes(spark, rows)).collect()
    ok = strict_readings(envelopes(spark, rows[:1])).collect()
    assert len(ok) == 1


def test_accepted_and_rejected_partition_the_records(spark, sf001):
    from fleetstream.sources.topic import read_messages

    env = read_messages(spark, sf001)
    records = env.select("partition", "offset").distinct()
    good = parse_readings(env).select("partition", "offset")
    bad = rejected_records(env).select("partition", "offset")
    assert good.intersect(bad).count() == 0
    assert good.union(bad).count() == records.count()
    assert not any(math.isnan(r[0]) for r in parse_readings(env).select("speed").collect())


def test_negative_zero_survives_dedup(spark):
    rows = [(0, 0, '{"vehicleId":"A","telemetry":{"speed":-0.0},' + GOOD_TS + '}')] * 2
    got = parse_readings(envelopes(spark, rows)).collect()
    assert len(got) == 1 and str(got[0]["speed"]) == "-0.0"
