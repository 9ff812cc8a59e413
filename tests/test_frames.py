"""Protobuf frames: decode, encode, JSON export and the round trips."""

import datetime as dt
import json

from pyspark.sql import functions as F
from fleetstream.operators import frames as fr
from fleetstream.schema import FRAME_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def frames_df(spark, payloads):
    rows = [(0, i, T0, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, FRAME_SCHEMA)


def test_json_round_trip_on_messages(spark, sf001):
    from fleetstream.plans import queries

    rows = queries.json_round_trip(spark, sf001).collect()
    assert rows and all(r["same"] for r in rows)
    out = queries.messages_to_json(spark, sf001).filter(F.col("json").contains("\n")).count()
    assert out == 0


def test_binary_topic_laws(spark, sf01):
    from compare import assert_frames_match, spark_rows
    from fleetstream.operators.readings import parse_readings
    from fleetstream.operators.rollup import window_averages
    from fleetstream.sources.topic import read_frames

    frames = read_frames(spark, sf01)
    records = frames.select("partition", "offset").distinct()
    good = fr.decode_frames(frames).select("partition", "offset")
    bad = fr.frame_decode_errors(frames).select("partition", "offset")
    assert good.intersect(bad).count() == 0
    assert good.union(bad).count() == records.count()
    assert bad.count() > 0

    direct = spark_rows(fr.decode_frames_readings(frames))
    via_json = spark_rows(parse_readings(fr.transcode(frames)))
    assert_frames_match(direct, via_json, ["partition", "offset"])

    assert fr.binary_round_trip(frames).filter("not same").count() == 0
    rollups = spark_rows(window_averages(fr.decode_frames_readings(frames)))
    assert rollups["n"].sum() == len(direct)
