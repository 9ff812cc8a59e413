"""Approximate reports against exact answers computed from the same readings."""

import math

from pyspark.sql import functions as F

from fleetstream.operators.readings import parse_records
from fleetstream.operators.reports import speed_histogram, trip_logbook
from fleetstream.plans import queries
from helpers import envelopes


def test_clock_offset_median_rank_within_one_percent(spark, sf01):
    readings = queries.parse_readings(spark, sf01).toPandas()
    d = (readings["record_ts"] - readings["payload_ts"]).dt.total_seconds()
    groups = {vid: sorted(v) for vid, v in d.groupby(readings["vehicle_id"])}
    got = {r["vehicle_id"]: r for r in queries.clock_offset_estimate(spark, sf01).collect()}
    assert set(got) == set(groups)
    for vid, values in groups.items():
        n = len(values)
        assert got[vid]["readings"] == n
        m = got[vid]["median_offset_s"]
        below = sum(1 for v in values if v < m - 1e-6)
        at_or_below = sum(1 for v in values if v <= m + 1e-6)
        target = math.ceil(n / 2)
        # Some rank of m (ties span below+1 .. at_or_below) lies within 1% of n of the middle rank.
        assert below + 1 - 0.01 * n <= target <= at_or_below + 0.01 * n, (vid, n, m)


def test_approx_vehicles_per_minute_within_five_percent(spark, sf01):
    readings = queries.parse_readings(spark, sf01).toPandas()
    minute = readings["record_ts"].dt.floor("min")
    exact = readings.groupby(minute)["vehicle_id"].nunique()
    counts = readings.groupby(minute).size()
    got = {r["minute"]: r for r in queries.approx_vehicles_per_minute(spark, sf01).collect()}
    assert len(got) == len(exact)
    for m, n in exact.items():
        row = got[m.to_pydatetime()]
        assert abs(row["vehicles_est"] - n) <= 0.05 * n
        assert row["readings"] == counts[m]


def test_absurd_speeds_fall_into_the_outermost_bins(spark):
    rows = spark.createDataFrame([(3e9,), (1e30,), (-1e30,), (-0.5,), (12.0,)], "speed float")
    found = {r["bin"]: r["readings"] for r in speed_histogram(rows).collect()}
    assert found == {2147483640: 2, -2147483640: 1, -10: 1, 10: 1}


def test_logbook_leaves_out_null_codes(spark):
    text = '{"vehicleId":"A","timestamp":"2024-01-01T00:00:00","diagnostics":{"dtcCodes":["P1",null,"P1"]}}'
    parsed = parse_records(envelopes(spark, [(1, 0, text)])).withColumn("vehicle_id", F.col("msg.vehicleId"))
    assert trip_logbook(parsed).first()["dtc_codes"] == ["P1"]
