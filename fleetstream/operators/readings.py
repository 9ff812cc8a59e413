"""From JSON topic records to typed readings, and the records set aside.

``parse_records`` attaches the parsed message, the device time and a reject
reason to every envelope row.  ``readings`` flattens accepted records to the
reading columns with missing metrics as 0.0 FLOAT.  ``parse_readings`` and
``rejected_records`` are the two halves of a table's records, each record
``(partition, offset)`` once.

A missing metric is 0.0 and counts in every mean: proto3 JSON leaves real
zeros out, so an absent key is a zero reading, not an unknown one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.functions.device_time import parse_device_time
from fleetstream.functions.message_json import CORRUPT, parse_message, reject_reason, zero_filled
from fleetstream.schema import METRICS, READING_COLUMNS
from fleetstream.sources.topic import distinct_records


def parse_records(envelopes: DataFrame) -> DataFrame:
    """Envelope rows plus ``msg`` (the message struct), ``payload_ts`` and ``reason``.

    ``reason`` is null for an accepted record, else the first of
    malformed, missing_vehicle_id, bad_timestamp, non_finite_metric.
    """
    parsed = envelopes.select(
        "partition", "offset", "record_ts", "value", parse_message(F.col("value")).alias("_m")
    )
    # Device time is its own projection step: the reason refers to it inside
    # a CASE branch, where common subexpressions are not shared.
    timed = parsed.select("*", parse_device_time(F.col("_m.timestamp")).alias("payload_ts"))
    return timed.select(
        "partition", "offset", "record_ts", "value",
        F.col("_m").dropFields(CORRUPT).alias("msg"),
        "payload_ts",
        reject_reason(F.col("value"), F.col("_m"), F.col("payload_ts")).alias("reason"),
    )


def route(parsed: DataFrame, keep: Column, *columns, carry=("partition", "offset")) -> DataFrame:
    """Rows of ``parsed`` where ``keep`` holds, projected to ``columns``.

    A plain ``filter`` would be pushed below the projection that parses the
    JSON, and the parse would then run twice: once in the filter, once in the
    projection.  Routing through ``inline`` of a zero- or one-element array
    keeps the parse in a single projection: each record is parsed once, and
    later filters on reading columns stay above the generator.

    ``columns`` are column names or ``(name, Column)`` pairs.  Names listed in
    ``carry`` pass through the generator unchanged, so a partitioning on the
    record key survives it.
    """
    names, passed, made = [], [], []
    for c in columns:
        name, expr = (c, None) if isinstance(c, str) else c
        names.append(name)
        if expr is None and name in carry:
            passed.append(name)
        else:
            made.append((F.col(name) if expr is None else expr).alias(name))
    gen = F.inline(F.when(keep, F.array(F.struct(*made))).otherwise(F.array()))
    out = parsed.select(*passed, gen)
    return out if out.columns == names else out.select(*names)


def accepted(parsed: DataFrame, *columns) -> DataFrame:
    return route(parsed, F.col("reason").isNull(), *(columns or parsed.columns))


def rejected(parsed: DataFrame, *columns) -> DataFrame:
    return route(parsed, F.col("reason").isNotNull(), *(columns or parsed.columns))


def reading_columns(msg: str = "msg") -> dict[str, Column]:
    """Reading columns by name, taken from the envelope and the parsed message."""
    tele = F.col(f"{msg}.telemetry")
    cols = {
        "partition": F.col("partition"),
        "offset": F.col("offset"),
        "vehicle_id": F.col(f"{msg}.vehicleId"),
        "record_ts": F.col("record_ts"),
        "payload_ts": F.col("payload_ts"),
    }
    cols.update({col: zero_filled(tele.getField(json_name)) for json_name, col in METRICS})
    return {name: cols[name].alias(name) for name in READING_COLUMNS}


def reading_select(msg: str = "msg") -> list:
    """Reading columns for ``route``: the record key by name, the rest computed."""
    cols = reading_columns(msg)
    return [name if name in ("partition", "offset") else (name, cols[name]) for name in READING_COLUMNS]


def readings(parsed: DataFrame) -> DataFrame:
    """Accepted records as flat readings; landing copies are still present."""
    return accepted(parsed, *reading_select())


def parse_readings(envelopes: DataFrame) -> DataFrame:
    """One typed reading per accepted record ``(partition, offset)``."""
    return distinct_records(readings(parse_records(envelopes)))


def rejected_records(envelopes: DataFrame) -> DataFrame:
    """One row per rejected record with the value exactly as received and its reason."""
    bad = rejected(parse_records(envelopes), "partition", "offset", "record_ts", "value", "reason")
    return distinct_records(bad)


def strict_readings(envelopes: DataFrame) -> DataFrame:
    """Readings, but any rejected record fails the query.

    The check is the routing condition itself, so it cannot be optimized
    away or reordered after a filter, and the JSON is still parsed once: the
    first task that meets a rejected record raises an error naming its
    partition, offset and reason.  A sink fed by this DataFrame commits
    nothing, because its job fails.
    """
    parsed = parse_records(envelopes)
    message = F.concat(
        F.lit("rejected record: partition="), F.col("partition").cast("string"),
        F.lit(" offset="), F.col("offset").cast("string"),
        F.lit(" reason="), F.col("reason"),
    )
    guarded = parsed.withColumn("_ok", F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message)))
    return distinct_records(route(guarded, F.col("_ok"), *reading_select()))
