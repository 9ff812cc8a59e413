"""JSON text <-> message struct, and the checks that decide a record's fate.

Parsing uses ``from_json`` with the full message schema and a corrupt-record
column, so one pass both types every field and notices any known field of the
wrong type (a quoted number, a group that is not an object, text that is not
JSON, a JSON value that is not an object).  ``from_json`` stops at the end of
the first JSON value, so trailing text is caught separately with
``json_array_length`` over the value wrapped in brackets, which only skims the
tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.schema import BOOL, DOUBLE, FLOAT, MESSAGE_FIELDS, METRICS, STRING, STRINGS, message_schema

CORRUPT = "_corrupt_record"


def _parse_schema() -> T.StructType:
    return T.StructType(message_schema().fields + [T.StructField(CORRUPT, T.StringType())])


def parse_message(value: Column) -> Column:
    """Parse JSON text to a struct: the message fields plus ``_corrupt_record``.

    A JSON number where text is expected becomes its decimal text; the strings
    ``"NaN"``, ``"Infinity"`` and ``"-Infinity"`` are accepted for float fields;
    JSON null and an absent key both give null.
    """
    return F.from_json(value, _parse_schema(), {
        "columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false",
    })


def is_single_json_value(value: Column) -> Column:
    """True when the text holds exactly one JSON value and nothing after it.

    Wrapped in brackets it must be a list of one.  A bracket in trailing text
    could close that list early, so one more item must make it a list of two.
    """
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed, F.lit(False))


def has_wrong_type(value: Column, msg: Column) -> Column:
    """True when a field holds a JSON type that parsing turned into text, or an
    infinity spelled in a way that JSON export never writes.

    The raw text is searched only where the parsed value looks suspicious.
    """
    vehicle = msg.getField("vehicleId")
    odd_vehicle = vehicle.rlike(r"\A(?:true|false|[{\[])") & value.rlike(r'"vehicleId"\s*:\s*[tf{\[]')
    codes = F.exists(msg.getField("diagnostics").getField("dtcCodes"), lambda c: c.rlike(r"\A(?:true|false|[-0-9{\[])"))
    text = r'"(?:[^"\\]|\\.)*+"'
    odd_codes = codes & value.rlike(rf'"dtcCodes"\s*:\s*\[\s*(?:(?:{text}|null)\s*,\s*)*+[^"n\s\]]')
    groups = [(f.json_name, c.json_name) for f in MESSAGE_FIELDS if f.kind == "group" for c in f.children if c.kind in (FLOAT, DOUBLE)]
    infinite = F.lit(False)
    for group, field in groups:
        infinite = infinite | F.coalesce(F.abs(msg.getField(group).getField(field)) == F.lit(float("inf")), F.lit(False))
    odd_number = infinite & value.rlike(r':\s*"(?:[+-]INF|INF|\+Infinity)"')
    return F.coalesce(odd_vehicle, F.lit(False)) | F.coalesce(odd_codes, F.lit(False)) | odd_number


def in_usual_form(value: Column) -> Column:
    """JSON text with schema spellings of keys (``fuel_level``) and quoted numbers
    of number fields (``"12.5"``) put in the form that ``parse_message`` reads.

    The wider rules of proto3 JSON allow both.  Quotes inside a JSON string are
    escaped, so the patterns match keys only.
    """
    fields = [f for top in MESSAGE_FIELDS for f in (top, *top.children)]
    for f in fields:
        if f.proto_name != f.json_name:
            value = F.regexp_replace(value, rf'"{f.proto_name}"(?=\s*:)', f'"{f.json_name}"')
    numbers = "|".join(f.json_name for f in fields if f.kind in (FLOAT, DOUBLE))
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    return F.regexp_replace(value, rf'("(?:{numbers})"\s*:\s*)"({number})"', "$1$2")


def has_both_spellings(value: Column) -> Column:
    """True when an object of the message holds a field under both of its names."""

    def both(text: Column, fields) -> Column:
        keys = F.json_object_keys(text)
        found = F.lit(False)
        for f in fields:
            if f.proto_name != f.json_name:
                found = found | (F.array_contains(keys, f.json_name) & F.array_contains(keys, f.proto_name))
        return F.coalesce(found, F.lit(False))

    found = both(value, MESSAGE_FIELDS)
    for group in (f for f in MESSAGE_FIELDS if f.kind == "group"):
        text = F.coalesce(*(F.get_json_object(value, f"$.{name}") for name in (group.json_name, group.proto_name)))
        found = found | both(text, group.children)
    return found


def is_non_finite(x: Column) -> Column:
    return F.isnan(x) | (F.abs(x) == F.lit(float("inf")))


def zero_filled(x: Column) -> Column:
    """A metric with null (absent key, JSON null, absent group) read as 0.0 FLOAT."""
    return F.coalesce(x, F.lit(0.0).cast("float"))


def reject_reason(value: Column, msg: Column, device_ts: Column) -> Column:
    """The first reason that applies, or null for an accepted record.

    Order: malformed, missing_vehicle_id, bad_timestamp, non_finite_metric.
    """
    tele = msg.getField("telemetry")
    non_finite = F.lit(False)
    for json_name, _ in METRICS:
        non_finite = non_finite | F.coalesce(is_non_finite(tele.getField(json_name)), F.lit(False))
    malformed = (
        value.isNull()
        | msg.isNull()
        | msg.getField(CORRUPT).isNotNull()
        | ~is_single_json_value(value)
        | has_wrong_type(value, msg)
    )
    return (
        F.when(malformed, F.lit("malformed"))
        .when(msg.getField("vehicleId").isNull(), F.lit("missing_vehicle_id"))
        .when(device_ts.isNull(), F.lit("bad_timestamp"))
        .when(non_finite, F.lit("non_finite_metric"))
    )


def _is_negative_zero(x: Column) -> Column:
    return (x == F.lit(0.0)) & x.cast("string").startswith("-")


def _omit_default(x: Column, kind: str) -> Column:
    """Null where proto3 JSON leaves the value out; -0.0 is kept."""
    if kind in (FLOAT, DOUBLE):
        return F.when((x != F.lit(0.0)) | _is_negative_zero(x), x)
    if kind == BOOL:
        return F.when(x, x)
    if kind == STRING:
        return F.when(x != F.lit(""), x)
    if kind == STRINGS:
        return F.when(F.size(x) > 0, x)
    raise ValueError(kind)


def export_struct(msg: Column) -> Column:
    """The message with default values nulled, ready for ``to_json``.

    A null group stays null (left out); a present group whose fields are all
    defaults becomes ``{}``.
    """
    parts = []
    for f in MESSAGE_FIELDS:
        col = msg.getField(f.json_name)
        if f.kind == "group":
            inner = F.struct(*[_omit_default(col.getField(c.json_name), c.kind).alias(c.json_name) for c in f.children])
            parts.append(F.when(col.isNotNull(), inner).alias(f.json_name))
        else:
            parts.append(_omit_default(col, f.kind).alias(f.json_name))
    return F.struct(*parts)


def with_defaults(msg: Column) -> Column:
    """The message with unset fields of present groups at their defaults."""
    unset = {
        FLOAT: F.lit(0.0).cast("float"), DOUBLE: F.lit(0.0), BOOL: F.lit(False), STRING: F.lit(""),
        STRINGS: F.array().cast("array<string>"),
    }
    parts = []
    for f in MESSAGE_FIELDS:
        col = msg.getField(f.json_name)
        if f.kind == "group":
            inner = F.struct(*[F.coalesce(col.getField(c.json_name), unset[c.kind]).alias(c.json_name) for c in f.children])
            parts.append(F.when(col.isNotNull(), inner).alias(f.json_name))
        else:
            parts.append(F.coalesce(col, unset[f.kind]).alias(f.json_name))
    return F.struct(*parts)


def message_to_json(msg: Column) -> Column:
    """Compact proto3-style JSON: camelCase keys, defaults left out.

    Floats are written with the shortest text that reads back to the same
    value; NaN and infinities as the strings "NaN", "Infinity", "-Infinity".
    """
    return F.to_json(export_struct(msg))
