"""The shell command, and the jobs and reports over whole messages."""

from pyspark.sql import functions as F

from fleetstream.__main__ import main
from fleetstream.plans.jobs import published_frames
from fleetstream.sinks.runs import TopicRuns
from fleetstream.operators.frames import transcode
from fleetstream.plans import queries


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_commands_run_the_jobs_and_add_nothing_again(spark, sf001, tmp_path, capsys):
    first = main(["run", "--source", sf001, "--out", str(tmp_path), "--console"])
    lines = capsys.readouterr().out.splitlines()
    again = main(["run", "--source", sf001, "--out", str(tmp_path)])
    table = spark.read.parquet(str(tmp_path / "rollup" / "rollups")).select("vehicle_id", "window_start", "n")
    assert table.count() == first["windows_written"] == len([x for x in lines if x.startswith("(")]) > 0
    assert again["rows_read"] == again["windows_written"] == 0
    want = queries.frames_rollup_job(spark, sf001).select(*table.columns)
    assert table.exceptAll(want).count() == 0


def test_binary_form_reads_back_as_the_same_json(spark, sf001, tmp_path):
    for _ in range(2):
        out = main(["publish-binary", "--source", sf001, "--out", str(tmp_path)])
    assert out == {"runs": [1]}
    published = published_frames(TopicRuns(spark, str(tmp_path)))
    back = transcode(published).select("partition", "offset", F.col("value").alias("json"))
    assert _same(back, queries.messages_to_json(spark, sf001))


def test_logbook_agrees_with_trips_and_readings(spark, sf001):
    trips = queries.trip_sessions(spark, sf001).select("vehicle_id", "trip_start", "trip_end")
    book = queries.trip_logbook(spark, sf001).cache()
    assert _same(trips, book.select(trips.columns))
    tops = queries.parse_readings(spark, sf001).groupBy("vehicle_id").agg(F.max("speed"))
    assert _same(tops, book.groupBy("vehicle_id").agg(F.max("max_speed")))
    codes = queries.dtc_code_counts(spark, sf001).select("code")
    assert _same(codes, book.select(F.explode("dtc_codes")).distinct())


def test_bridge_prints_each_message_once(spark, sf001, tmp_path, capsys):
    out = main(["bridge", "--source", sf001, "--out", str(tmp_path), "--console"])
    main(["bridge", "--source", sf001, "--out", str(tmp_path), "--console"])
    lines = [x.split(" ", 1) for x in capsys.readouterr().out.splitlines() if x[:1].isdigit()]
    published = spark.read.parquet(out["json_topic"]).collect()
    assert sorted(map(tuple, lines)) == sorted((f"{r['partition']}:{r['offset']}", r["value"]) for r in published) != []
