"""Device time: the ``timestamp`` text a vehicle puts in its message.

Accepted shapes: ``yyyy-MM-dd`` (midnight UTC), or ``yyyy-MM-ddTHH:mm:ss``
with an optional fraction and an optional zone (``Z`` or ``+hh:mm`` /
``-hh:mm``).  Zone-less text is read as UTC.  Anything else, including a time
without a date, epoch digits, surrounding spaces or an impossible calendar
date, gives null.  The result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
HAS_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def parse_device_time(text: Column) -> Column:
    """Parse device time text to a TIMESTAMP, or null when it is not valid."""
    normalized = (
        F.when(text.rlike(DATE_ONLY), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(DATE_TIME) & text.rlike(HAS_ZONE), text)
        .when(text.rlike(DATE_TIME), F.concat(text, F.lit("Z")))
    )
    # An explicit zone on every accepted text makes the cast independent of
    # spark.sql.session.timeZone; try_cast turns impossible dates into null.
    return normalized.try_cast("timestamp")
