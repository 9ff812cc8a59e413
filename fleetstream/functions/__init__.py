"""Column functions: pure expressions over ``pyspark.sql.functions``.

Nothing here runs Python per row; every function returns a ``Column`` that
Catalyst compiles into whole-stage generated code.
"""

from fleetstream.functions.device_time import parse_device_time
from fleetstream.functions.message_json import (
    is_non_finite,
    message_to_json,
    parse_message,
    reject_reason,
    zero_filled,
)
from fleetstream.functions.time_buckets import utc_date, window_start

__all__ = [
    "parse_device_time",
    "parse_message",
    "reject_reason",
    "message_to_json",
    "is_non_finite",
    "zero_filled",
    "utc_date",
    "window_start",
]
