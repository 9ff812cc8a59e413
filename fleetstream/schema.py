"""The vehicle message: one field table, and every schema derived from it.

The message has a vehicle id, five groups of readings and a device time.
Each entry of ``MESSAGE_FIELDS`` gives the JSON name (proto3 lowerCamelCase),
the protobuf field name, the protobuf field number and the type.  These names
and numbers are the wire contract shared with the vehicles and the bridge, so
they must not change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Scalar kinds used in the field table.
STRING = "string"
FLOAT = "float"  # 32-bit float on the wire
DOUBLE = "double"  # 64-bit float on the wire
BOOL = "bool"
STRINGS = "repeated string"


@dataclass(frozen=True)
class Field:
    json_name: str
    proto_name: str
    number: int
    kind: str  # one of the scalar kinds above, or "group"
    children: tuple = ()


def _group(json_name, proto_name, number, *children):
    return Field(json_name, proto_name, number, "group", tuple(children))


# The message layout: JSON name, protobuf name, field number, type.
MESSAGE_FIELDS = (
    Field("vehicleId", "vehicle_id", 1, STRING),
    _group(
        "telemetry", "telemetry", 2,
        Field("speed", "speed", 1, FLOAT),
        Field("rpm", "rpm", 2, FLOAT),
        Field("fuelLevel", "fuel_level", 3, FLOAT),
        Field("engineTemp", "engine_temp", 4, FLOAT),
        Field("batteryVoltage", "battery_voltage", 5, FLOAT),
        Field("odometer", "odometer", 6, FLOAT),
    ),
    _group(
        "gps", "gps", 3,
        Field("latitude", "latitude", 1, DOUBLE),
        Field("longitude", "longitude", 2, DOUBLE),
        Field("altitude", "altitude", 3, DOUBLE),
        Field("speedOverGround", "speed_over_ground", 4, DOUBLE),
        Field("heading", "heading", 5, DOUBLE),
    ),
    _group(
        "diagnostics", "diagnostics", 4,
        Field("dtcCodes", "dtc_codes", 1, STRINGS),
        Field("engineLoad", "engine_load", 2, FLOAT),
        Field("throttlePosition", "throttle_position", 3, FLOAT),
        Field("transmissionTemp", "transmission_temp", 4, FLOAT),
        Field("tirePressure", "tire_pressure", 5, FLOAT),
    ),
    _group(
        "driverBehavior", "driver_behavior", 5,
        Field("acceleration", "acceleration", 1, FLOAT),
        Field("deceleration", "deceleration", 2, FLOAT),
        Field("steeringAngle", "steering_angle", 3, FLOAT),
        Field("seatbeltFastened", "seatbelt_fastened", 4, BOOL),
        Field("airbagDeployed", "airbag_deployed", 5, BOOL),
    ),
    _group(
        "infotainment", "infotainment", 6,
        Field("mediaPlaying", "media_playing", 1, STRING),
        Field("bluetoothConnected", "bluetooth_connected", 2, BOOL),
        Field("connectedDevices", "connected_devices", 3, STRINGS),
        Field("currentRoute", "current_route", 4, STRING),
    ),
    Field("timestamp", "timestamp", 7, STRING),
)

# The six telemetry metrics the rollup averages: (JSON name, reading column).
METRICS = (
    ("speed", "speed"),
    ("rpm", "rpm"),
    ("fuelLevel", "fuel_level"),
    ("engineTemp", "engine_temp"),
    ("batteryVoltage", "battery_voltage"),
    ("odometer", "odometer"),
)
METRIC_COLUMNS = tuple(col for _, col in METRICS)
AVG_COLUMNS = tuple(f"avg_{col}" for col in METRIC_COLUMNS)

_SPARK_TYPES = {
    STRING: T.StringType(),
    FLOAT: T.FloatType(),
    DOUBLE: T.DoubleType(),
    BOOL: T.BooleanType(),
    STRINGS: T.ArrayType(T.StringType()),
}


def spark_type(field: Field) -> T.DataType:
    if field.kind == "group":
        return T.StructType([T.StructField(c.json_name, spark_type(c)) for c in field.children])
    return _SPARK_TYPES[field.kind]


def message_schema(fields=None) -> T.StructType:
    """The parsed message as a Spark struct, with the JSON (camelCase) names;
    ``fields`` takes a part of its top-level fields."""
    return T.StructType([T.StructField(f.json_name, spark_type(f)) for f in fields or MESSAGE_FIELDS])


MESSAGE_GROUPS = [f.json_name for f in MESSAGE_FIELDS if f.kind == "group"]


def leaf_paths() -> list[tuple[str, Field]]:
    """All 27 leaf fields as (dotted JSON path, field), in field-number order."""
    out = []
    for f in MESSAGE_FIELDS:
        if f.kind == "group":
            out.extend((f"{f.json_name}.{c.json_name}", c) for c in f.children)
        else:
            out.append((f.json_name, f))
    return out


ENVELOPE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

FRAME_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

READING_COLUMNS = (
    "partition", "offset", "vehicle_id", "record_ts", "payload_ts", *METRIC_COLUMNS,
)

ROLLUP_COLUMNS = (
    "vehicle_id", "window_start", "window_end", "n", *AVG_COLUMNS,
)

SINK_ROW_COLUMNS = ("vehicleId", *AVG_COLUMNS, "timestamp")

REJECT_REASONS = ("malformed", "missing_vehicle_id", "bad_timestamp", "non_finite_metric")
