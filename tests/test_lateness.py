"""Watermark replay and trips against a plain Python replay of the same rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetstream.operators import lateness
from fleetstream.operators.ordered_scan import exclusive_running
from fleetstream.operators.reports import trip_sessions

T0 = dt.datetime(2024, 1, 1)


def made_up_readings(spark, seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for p in range(3):
        ts = 0.0
        for o in range(n):
            ts += rnd.choice([0.2, 0.5, 1.0, 3.0, 90.0])
            late = rnd.random() < 0.1
            t = ts - rnd.choice([2.0, 6.0, 11.0]) if late else ts
            vid = rnd.choice(["A", "B", " A", "c"])
            rows.append((p, 1000 + o * 3, vid, T0 + dt.timedelta(seconds=t), float(o % 50)))
    return spark.createDataFrame(
        rows, "partition int, offset long, vehicle_id string, record_ts timestamp, speed float"
    ), rows


def python_watermarks(rows, delay=5.0):
    out = {}
    best = {}
    for p, o, _, ts, _ in sorted(rows, key=lambda r: (r[0], r[1])):
        prev = best.get(p)
        out[(p, o)] = None if prev is None else prev - dt.timedelta(seconds=delay)
        best[p] = ts if prev is None else max(prev, ts)
    return out


def test_blockwise_running_max_equals_replay(spark):
    df, rows = made_up_readings(spark)
    want = python_watermarks(rows)
    # A tiny block width forces many blocks per partition.
    scanned = exclusive_running(
        df, ["partition"], "offset", F.unix_micros("record_ts"), "max", F.floor(F.col("offset") / 7), "m"
    )
    got = {
        (r["partition"], r["offset"]): (None if r["m"] is None else T0 + dt.timedelta(microseconds=r["m"]) - dt.timedelta(seconds=5)
                                        - (T0 - dt.datetime(1970, 1, 1)))
        for r in scanned.collect()
    }
    assert got == want


def test_drop_late_is_window_closed_not_just_behind(spark):
    df, rows = made_up_readings(spark)
    marks = python_watermarks(rows)
    want_late, want_behind = set(), set()
    for p, o, _, ts, _ in rows:
        wm = marks[(p, o)]
        if wm is None:
            continue
        epoch = (ts - dt.datetime(1970, 1, 1)).total_seconds()
        window_end = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=(epoch // 5) * 5 + 5)
        if window_end <= wm:
            want_late.add((p, o))
        if ts < wm:
            want_behind.add((p, o))
    got = {(r["partition"], r["offset"]) for r in lateness.drop_late(df).collect()}
    assert got == want_late
    assert want_late < want_behind
    report = {r["partition"]: r for r in lateness.late_row_report(df).collect()}
    for p in range(3):
        assert report[p]["dropped"] == sum(1 for k in want_late if k[0] == p)
        assert report[p]["behind"] == sum(1 for k in want_behind if k[0] == p)
        assert report[p]["dropped"] <= report[p]["behind"] <= report[p]["readings"]


def test_trip_sessions_equal_gap_split(spark):
    df, rows = made_up_readings(spark, seed=11)
    by_vehicle = {}
    for _, _, vid, ts, speed in rows:
        by_vehicle.setdefault(vid, []).append((ts, speed))
    want = set()
    for vid, items in by_vehicle.items():
        items.sort()
        start = prev = None
        count = total = 0
        for ts, speed in items:
            if prev is not None and (ts - prev).total_seconds() > 60:
                want.add((vid, start, count, round(total / count, 6)))
                start, count, total = None, 0, 0.0
            if start is None:
                start = ts
            prev = ts
            count += 1
            total += speed
        want.add((vid, start, count, round(total / count, 6)))
    got = {
        (r["vehicle_id"], r["trip_start"], r["readings"], round(r["avg_speed"], 6))
        for r in trip_sessions(df).collect()
    }
    assert got == want
