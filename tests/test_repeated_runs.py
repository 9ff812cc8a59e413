"""Tables stored as folders, repeated batch jobs, run totals, console lines."""

import pytest
from pyspark.sql import functions as F

from fleetstream.plans import jobs, queries
from fleetstream.sinks.console import print_rows
from fleetstream.sinks.runs import TopicRuns
from fleetstream.sources.topic import read_frames, read_messages, stream_messages
from fleetstream.streaming import rollup as streaming


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_read_tables_of_many_files(spark, sf001, tmp_path):
    read_messages(spark, sf001).repartition(3).write.parquet(str(tmp_path / "vehicle_messages.parquet"))
    read_frames(spark, sf001).repartition(3).write.parquet(str(tmp_path / "vehicle_frames.parquet"))
    for query in (queries.stream_window_averages, queries.transcode_stream_job, queries.quarantine_job):
        one, many = query(spark, sf001), query(spark, str(tmp_path))
        assert one.count() > 0
        columns = [c for c in one.columns if not c.startswith("avg_")]
        assert _same(one.select(columns), many.select(columns))


def test_run_totals_cover_every_batch_of_one_run(spark, sf001, tmp_path):
    source = tmp_path / "in"
    records = read_messages(spark, sf001).limit(60)
    records.repartition(5).write.parquet(str(source / "a.parquet"))
    job = streaming.RollupRun(str(tmp_path / "job"))
    kept = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        read = lambda: stream_messages(spark, str(source), "*", max_files_per_trigger=1)
        first = streaming.run_rollup_job(spark, read(), job, console=False)
        records.limit(10).coalesce(1).write.parquet(str(source / "b.parquet"))
        second = streaming.run_rollup_job(spark, read(), job, console=False)
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", kept)
    assert (first["rows_read"], second["rows_read"]) == (60, 10)


def _keys(table, *more):
    return sorted(table.select("partition", "offset", *more).collect())


def test_jobs_take_each_record_once(spark, sf001, tmp_path):
    """Growing, overlapping, gapped and unchanged topics, for each job."""
    frames, messages = read_frames(spark, sf001), read_messages(spark, sf001)
    low, third = F.col("offset") % 1000 < 500, F.col("offset") % 3
    parts = (third == 0, low | (third == 1), F.lit(True), F.lit(True))
    cases = (
        (jobs.run_transcode, frames, (jobs.published_json,)),
        (jobs.run_binary_publish, messages, (jobs.published_frames, jobs.quarantined)),
        (jobs.run_backfill, messages, (jobs.quarantined,)),
    )
    for job, rows, tables in cases:
        folder = str(tmp_path / job.__name__)
        for part in parts:
            runs = job(spark, rows.where(part), folder)
        assert len(runs.numbers()) == 3  # the last run found nothing new
        whole = job(spark, rows, folder + "-at-once")
        for table in tables:
            assert _keys(table(runs)) == _keys(table(whole)) != []
    key = ["vehicle_id", "window_start", "n"]
    assert _same(jobs.stored_rollups(runs).select(key), queries.window_averages(spark, sf001).select(key))


def test_a_run_that_was_broken_off_leaves_nothing(spark, sf001, tmp_path):
    messages = read_messages(spark, sf001).where("partition = 0")
    runs = TopicRuns(spark, str(tmp_path))
    with pytest.raises(Exception):
        runs.commit({"messages": messages}, {"sums": (messages.select(F.raise_error(F.lit("lost"))), ())})
    assert runs.numbers() == []
    assert jobs.stored_rollups(jobs.run_backfill(spark, messages, str(tmp_path))).count() > 0


def test_bridge_queries_agree(spark, sf001):
    published = queries.topic_publish(spark, sf001)
    assert published.count() == queries.transcode_job(spark, sf001).count() > 0
    assert queries.frames_rollup_job(spark, sf001).count() > 0


def test_console_prints_one_line_per_row(spark, sf001, capsys):
    rows = queries.window_averages(spark, sf001).limit(20)
    print_rows(rows)
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == 20 and all(line.startswith("('") for line in lines)


def test_message_table_holds_both_topics_once(spark, sf001, tmp_path):
    frames, messages = read_frames(spark, sf001), read_messages(spark, sf001)
    counts = []
    for _ in range(2):
        table = jobs.stored_messages(jobs.run_message_table(spark, messages, frames, str(tmp_path)))
        counts.append({r["topic"]: r["count"] for r in table.groupBy("topic").count().collect()})
    assert counts[0] == counts[1] and set(counts[0]) == {"json", "binary"}
    assert counts[0]["json"] == queries.parse_readings(spark, sf001).count()
    assert table.select("topic", "partition", "offset").distinct().count() == sum(counts[0].values())
    # The same messages, sent in binary form, give the same rows.
    both = str(tmp_path / "both")
    sent = queries.encode_frames(spark, sf001)
    table = jobs.stored_messages(jobs.run_message_table(spark, messages, sent, both)).drop("topic")
    texts = table.select("partition", "offset", "vehicle_id", "payload_ts", F.to_json(F.struct("telemetry", "gps", "diagnostics", "driverBehavior", "infotainment")).alias("groups"))
    different = texts.groupBy("partition", "offset").agg(F.count("*").alias("n"), F.count_distinct("vehicle_id", "payload_ts", "groups").alias("forms"))
    assert different.where("n = 2 AND forms > 1").count() == 0 and different.where("n = 2").count() > 0
