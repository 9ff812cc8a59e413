"""Where records come from: landed topic tables, file streams and Kafka."""

from fleetstream.sources.topic import (
    distinct_records,
    kafka_stream_options,
    read_frames,
    read_messages,
    read_table,
    read_topic,
    stream_frames,
    stream_messages,
)

__all__ = [
    "distinct_records",
    "kafka_stream_options",
    "read_frames",
    "read_messages",
    "read_table",
    "read_topic",
    "stream_frames",
    "stream_messages",
]
