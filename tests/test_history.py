"""Warehouse rollup table: latest row, rewrites, merge and sink clean-up."""

import datetime as dt
import pathlib

from fleetstream.operators import history as h
from fleetstream.plans import jobs
from fleetstream.session import new_work_dir

T0 = dt.datetime(2025, 3, 2)
W = dt.timedelta(seconds=5)
SCHEMA = (
    "vehicle_id string, window_start timestamp, window_end timestamp, n long, avg_speed float, avg_rpm float, "
    "avg_fuel_level float, avg_engine_temp float, avg_battery_voltage float, avg_odometer float, batch_id long, "
    "written_at timestamp"
)


def row(vid, w, n, speed, batch, written, volt=12.0):
    return (vid, T0 + w * W, T0 + (w + 1) * W, n, speed, 1.0, 2.0, 3.0, volt, 4.0, batch, T0 + dt.timedelta(hours=written))


def history(spark):
    return spark.createDataFrame([
        row("A", 0, 3, 10.0, 1, 1),
        row("A", 0, 3, 10.0, 1, 1),            # written twice, identical
        row("A", 0, 5, 12.0, 7, 9),            # rewritten later by a backfill
        row("A", 1, 2, 20.0, 2, 2, volt=None),  # column added later: null
        row("a", 1, 4, 30.0, 3, 2),            # another exact id
        row("B", 2, 1, 40.0, 4, 3),
        row("B", 2, 1, 41.0, 5, 3),            # same written_at: larger batch wins
    ], SCHEMA)


def test_latest_and_rewrites(spark):
    latest = {(r["vehicle_id"], r["window_start"]): r for r in h.history_latest(history(spark)).collect()}
    assert len(latest) == 4
    assert latest[("A", T0)]["n"] == 5 and latest[("A", T0)]["batch_id"] == 7
    assert latest[("B", T0 + 2 * W)]["avg_speed"] == 41.0
    assert latest[("A", T0 + W)]["avg_battery_voltage"] is None
    rewrites = {(r["vehicle_id"], r["window_start"]): r for r in h.history_rewrites(history(spark)).collect()}
    assert set(rewrites) == {("A", T0), ("B", T0 + 2 * W)}
    assert (rewrites[("A", T0)]["writes"], rewrites[("A", T0)]["versions"]) == (3, 2)
    assert (rewrites[("B", T0 + 2 * W)]["writes"], rewrites[("B", T0 + 2 * W)]["versions"]) == (2, 2)


def files(table, date):
    """Names and write times of a date's files."""
    folder = pathlib.Path(table.removeprefix("file:"), f"window_date={date}")
    return {(f.name, f.stat().st_mtime_ns) for f in folder.glob("*.parquet")}


def test_merge_replaces_keys_and_is_idempotent(spark):
    fresh = spark.createDataFrame([
        ("A", T0, T0 + W, 6, 11.0, 1.0, 2.0, 3.0, 12.5, 4.0),
        ("C", T0, T0 + W, 1, 50.0, 1.0, 2.0, 3.0, 12.5, 4.0),
    ], "vehicle_id string, window_start timestamp, window_end timestamp, n long, avg_speed float, avg_rpm float, "
       "avg_fuel_level float, avg_engine_temp float, avg_battery_voltage float, avg_odometer float")
    target = new_work_dir(spark, "test-upsert")
    next_day = spark.createDataFrame([row("D", 20_000, 1, 60.0, 6, 4)], SCHEMA)
    jobs.create_rollup_table(history(spark).union(next_day), target)
    untouched = files(target, "2025-03-03")
    assert untouched
    jobs.run_upsert(spark, fresh, target, batch_id=99)
    once = spark.read.parquet(target).drop("window_date")
    cols = [c for c in once.columns if c != "written_at"]
    first = sorted(once.select(cols).collect())
    # Merging the same rows again into the merged table changes nothing but
    # the write stamps of the merged rows.
    jobs.run_upsert(spark, fresh, target, batch_id=99)
    assert files(target, "2025-03-03") == untouched
    twice = spark.read.parquet(target).drop("window_date")
    key = ["vehicle_id", "window_start"]
    assert sorted(twice.select(cols).collect()) == first
    got = {(r["vehicle_id"], r["window_start"]): r for r in twice.collect()}
    assert len(got) == 6 and twice.select(*key).distinct().count() == 6
    assert (got[("A", T0)]["n"], got[("A", T0)]["batch_id"]) == (6, 99)
    assert got[("C", T0)]["avg_speed"] == 50.0
    assert got[("B", T0 + 2 * W)]["avg_speed"] == 41.0 and got[("B", T0 + 2 * W)]["batch_id"] == 5
    assert got[("A", T0 + W)]["avg_battery_voltage"] is None


def test_sink_cleanup_folds_replays(spark):
    # Made-up sink rows: one window result appended by three restarts, one null id.
    rows = [("A", 1.0, 2.0, 3.0, 4.0, 12.6, 5.0, T0 + dt.timedelta(minutes=m)) for m in (5, 1, 9)]
    rows += [(None, 1.0, 2.0, 3.0, 4.0, 12.6, 5.0, T0), ("B", 1.0, 2.0, 3.0, 4.0, 12.6, 5.0, T0)]
    df = spark.createDataFrame(rows, "vehicleId string, avg_speed float, avg_rpm float, avg_fuel_level float, "
                                     "avg_engine_temp float, avg_battery_voltage float, avg_odometer float, timestamp timestamp")
    out = {r["vehicleId"]: r for r in h.sink_replay_cleanup(df).collect()}
    assert set(out) == {"A", None, "B"}
    assert out["A"]["copies"] == 3 and out["A"]["first_inserted"] == T0 + dt.timedelta(minutes=1)
