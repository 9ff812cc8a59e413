"""Binary topic: decode protobuf frames, encode messages, and export JSON.

Decoding and encoding run in ``mapInArrow``: each task streams its
partition's Arrow batches through the protobuf codec, with no shuffle and
nothing passing through the Spark driver.  Everything after the decode (JSON
export, readings, rollups) is plain Spark SQL again.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.functions.device_time import parse_device_time
from fleetstream.functions.message_json import is_non_finite, message_to_json, with_defaults, zero_filled
from fleetstream.functions.protobuf_codec import decode_values, encode_messages
from fleetstream.operators.readings import route
from fleetstream.schema import FRAME_SCHEMA, MESSAGE_FIELDS, METRICS, READING_COLUMNS, message_schema
from fleetstream.session import ship_package
from fleetstream.sources.topic import distinct_records

# The parts of a message that a reading is made of.
READING_FIELDS = [f for f in MESSAGE_FIELDS if f.json_name in ("vehicleId", "telemetry", "timestamp")]


def _decode_partition(batches, fields):
    for batch in batches:
        values = batch.column("value").to_pylist()
        msgs, reasons = decode_values(values, fields)
        kept_value = [v if r is not None else None for v, r in zip(values, reasons)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("partition"),
                batch.column("offset"),
                batch.column("record_ts"),
                pa.array(kept_value, pa.binary()),
                msgs,
                pa.array(reasons, pa.string()),
            ],
            schema=pa.schema([
                ("partition", pa.int32()), ("offset", pa.int64()), ("record_ts", batch.schema.field("record_ts").type),
                ("value", pa.binary()), ("msg", msgs.type), ("reason", pa.string()),
            ]),
        )


def decode_all(frames: DataFrame, fields=MESSAGE_FIELDS) -> DataFrame:
    """Every frame with its decoded ``msg`` and a ``reason`` (null when decoded).

    ``value`` is kept only for frames that fail, for the quarantine.  ``fields``
    are the top-level fields that ``msg`` gets; fewer take less time.
    """
    ship_package(frames.sparkSession)  # the codec runs on the executors
    schema = T.StructType([*FRAME_SCHEMA.fields, T.StructField("msg", message_schema(fields)), T.StructField("reason", T.StringType())])
    return frames.select(*FRAME_SCHEMA.fieldNames()).mapInArrow(lambda batches: _decode_partition(batches, fields), schema)


def decode_frames(frames: DataFrame, fields=MESSAGE_FIELDS) -> DataFrame:
    """Distinct decodable frames: ``partition, offset, record_ts, msg``."""
    decoded = route(decode_all(frames, fields), F.col("reason").isNull(), "partition", "offset", "record_ts", "msg")
    return distinct_records(decoded)


def frame_decode_errors(frames: DataFrame) -> DataFrame:
    """Distinct frames that cannot be decoded: ``null_value`` or ``undecodable``."""
    bad = route(decode_all(frames, MESSAGE_FIELDS[:1]), F.col("reason").isNotNull(), "partition", "offset", "record_ts", "value", "reason")
    return distinct_records(bad)


def _encode_partition(batches):
    for batch in batches:
        encoded = encode_messages(batch.column("msg").to_pylist())
        yield pa.RecordBatch.from_arrays(
            [batch.column("partition"), batch.column("offset"), batch.column("record_ts"), pa.array(encoded, pa.binary())],
            names=["partition", "offset", "record_ts", "value"],
        )


ENCODED_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])


def encode_frames(messages: DataFrame) -> DataFrame:
    """Canonical protobuf bytes for each message: ``partition, offset, record_ts, value``."""
    ship_package(messages.sparkSession)  # the codec runs on the executors
    return messages.select("partition", "offset", "record_ts", "msg").mapInArrow(_encode_partition, ENCODED_SCHEMA)


def messages_to_json(messages: DataFrame) -> DataFrame:
    """Compact proto3 JSON per message: ``partition, offset, json``."""
    return messages.select("partition", "offset", message_to_json(F.col("msg")).alias("json"))


def transcode(frames: DataFrame) -> DataFrame:
    """Decodable frames as JSON topic records: ``partition, offset, record_ts, value``."""
    return decode_frames(frames).select(
        "partition", "offset", "record_ts", message_to_json(F.col("msg")).alias("value")
    )


def _canonical_text(msg_col):
    """Text form that tells every field value apart (NaN equals NaN, -0.0 is not 0.0)."""
    return F.to_json(msg_col)


def _recode_partition(batches):
    for batch in batches:
        again, reasons = decode_values(encode_messages(batch.column("msg").to_pylist()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("partition"), batch.column("offset"), batch.column("msg"), again, pa.array(reasons, pa.string())],
            names=["partition", "offset", "msg", "again", "reason"],
        )


RECODED_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg", message_schema()),
    T.StructField("again", message_schema()),
    T.StructField("reason", T.StringType()),
])


def binary_round_trip(frames: DataFrame) -> DataFrame:
    """Decode, encode canonically, decode again: ``same`` when nothing changed.

    The first message travels with its second form, so they need no join.
    """
    both = decode_frames(frames).select("partition", "offset", "msg").mapInArrow(_recode_partition, RECODED_SCHEMA)
    same = F.coalesce(
        F.col("reason").isNull() & (_canonical_text(F.col("msg")) == _canonical_text(F.col("again"))), F.lit(False)
    )
    return both.select("partition", "offset", same.alias("same"))


def json_round_trip(messages: DataFrame) -> DataFrame:
    """Export to JSON and parse back: ``same`` when the message survives.

    The message itself is compared with what the text reads back as, with
    fields that are left out filled with their defaults on both sides, so a
    field that the export forgets shows.
    """
    # The text is read back in a step of its own: with_defaults refers to every field,
    # and each would otherwise export and parse the whole message again.
    back = F.from_json(message_to_json(F.col("msg")), message_schema())
    both = messages.select(
        "partition", "offset", _canonical_text(with_defaults(F.col("msg"))).alias("sent"), back.alias("back")
    )
    same = F.coalesce(F.col("sent") == _canonical_text(with_defaults(F.col("back"))), F.lit(False))
    return both.select("partition", "offset", same.alias("same"))


def frame_readings_all(decoded: DataFrame) -> DataFrame:
    """Decoded frames with the reading columns and a reject ``reason``.

    The rules of JSON records apply: an empty vehicle id is missing (proto3
    cannot tell empty from unset), device time must be valid, and a NaN or
    infinite telemetry metric rejects the record.
    """
    tele = F.col("msg.telemetry")
    payload_ts = parse_device_time(F.col("msg.timestamp"))
    non_finite = F.lit(False)
    for json_name, _ in METRICS:
        non_finite = non_finite | F.coalesce(is_non_finite(tele.getField(json_name)), F.lit(False))
    vid = F.col("msg.vehicleId")
    reason = (
        F.when(vid.isNull() | (vid == F.lit("")), F.lit("missing_vehicle_id"))
        .when(payload_ts.isNull(), F.lit("bad_timestamp"))
        .when(non_finite, F.lit("non_finite_metric"))
    )
    cols = {
        "partition": F.col("partition"), "offset": F.col("offset"), "vehicle_id": vid,
        "record_ts": F.col("record_ts"), "payload_ts": payload_ts,
    }
    cols.update({col: zero_filled(tele.getField(j)) for j, col in METRICS})
    return decoded.select(*[cols[c].alias(c) for c in READING_COLUMNS], reason.alias("reason"))


def decode_frames_readings(frames: DataFrame) -> DataFrame:
    """Typed readings straight from binary frames, without JSON."""
    scored = frame_readings_all(decode_frames(frames, READING_FIELDS))
    return route(scored, F.col("reason").isNull(), *READING_COLUMNS)
