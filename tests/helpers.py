"""Small builders for hand-made envelope rows."""

from __future__ import annotations

import datetime as dt

from fleetstream.schema import ENVELOPE_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def envelopes(spark, rows):
    """rows: (offset, seconds after T0, value) in partition 0, or
    (partition, offset, seconds, value)."""
    out = []
    for r in rows:
        if len(r) == 3:
            r = (0, *r)
        p, o, s, v = r
        out.append((p, o, at(s), v))
    return spark.createDataFrame(out, ENVELOPE_SCHEMA)
