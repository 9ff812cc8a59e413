"""Rollup tables in snapshots: compaction, repair of a range, readers meanwhile."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetstream.functions.time_buckets import utc_date
from fleetstream.plans import jobs, queries
from fleetstream.sinks.snapshots import SnapshotTable
from fleetstream.sources.topic import read_messages, read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def stored(spark, sf001, tmp_path):
    """The history with a file for each date and three deliveries."""
    history = read_table(spark, sf001, "rollup_history").select(jobs.HISTORY_SCHEMA.fieldNames())
    table = SnapshotTable(spark, str(tmp_path / "table"), jobs.HISTORY_SCHEMA)
    dated = history.withColumns({"window_date": utc_date(F.col("window_start")), "delivery": F.col("n") % 3})
    table.append(dated, "delivery")
    return history, table


def test_compaction_keeps_rows_and_readers(spark, stored):
    history, table = stored
    early_reader = table.read()
    listed = table.files().collect()
    days = sorted({r["window_date"] for r in listed})
    assert len(days) == 2 and len(listed) == 6
    n = sum(r["row_count"] for r in listed if r["window_date"] == days[0])
    table.compact(rows_per_file=n // 2)
    after = table.files().groupBy("window_date").count().collect()
    assert {r["window_date"]: r["count"] for r in after} == {days[0]: 3, days[1]: 3}  # already as few as wanted
    report = {r["window_date"]: r for r in jobs.run_compaction(table).collect()}
    assert [(report[d]["files_before"], report[d]["files_after"]) for d in days] == [(3, 1), (3, 3)]
    assert report[days[0]]["row_count"] == n
    assert _same(table.read().drop("window_date"), history)
    names = {r["file"] for r in table.files().collect()}
    jobs.run_compaction(table)
    assert {r["file"] for r in table.files().collect()} == names
    with pytest.raises(Exception):  # replaced files are gone for readers of the old snapshot
        early_reader.count()


def test_a_broken_change_is_not_seen(spark, stored):
    history, table = stored
    bad = table.read().withColumn("n", F.raise_error(F.lit("lost")).cast("long"))
    with pytest.raises(Exception):
        table.replace([dt.date(2025, 3, 2)], bad)
    assert _same(table.read().drop("window_date"), history)


def test_repair_replaces_exactly_the_range(spark, sf001):
    start, end = (dt.datetime(2025, 3, 3, h, tzinfo=dt.timezone.utc) for h in (1, 2))
    inside = (F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(end))
    got = queries.rollup_range_repair(spark, sf001).cache()
    stored = queries.history_latest(spark, sf001)
    assert _same(got.where(~inside), stored.where(~inside))
    fresh = queries.window_averages(spark, sf001).where(inside)
    assert fresh.count() > 0 and _same(got.where(inside).select(fresh.columns), fresh)


def test_repair_can_empty_a_date(spark, sf001, stored, tmp_path):
    _, table = stored
    start, end = (dt.datetime(2025, 3, d, tzinfo=dt.timezone.utc) for d in (2, 3))
    nothing = read_messages(spark, sf001).where("false")
    jobs.run_range_repair(spark, nothing, table, start, end, str(tmp_path / "rejects"), batch_id=1)
    assert [r[0] for r in table.read().select("window_date").distinct().collect()] == [dt.date(2025, 3, 3)]
    with pytest.raises(ValueError, match="window bound"):
        jobs.run_range_repair(spark, nothing, table, start, end + dt.timedelta(seconds=1), str(tmp_path / "r"), batch_id=1)
