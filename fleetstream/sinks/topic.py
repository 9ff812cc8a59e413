"""Publishing JSON records: to a Kafka topic, or to an envelope table.

Records are published without a key.  An envelope table keeps the input's
``partition, offset, record_ts`` as columns; a real topic assigns its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def kafka_sink_options(bootstrap_servers: str, topic: str) -> dict:
    """Options for ``write.format("kafka")`` / ``writeStream.format("kafka")``."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def publish_to_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Append ``value`` of every record to a topic (batch).  Needs the
    spark-sql-kafka package on the classpath."""
    records.select("value").write.format("kafka").options(**kafka_sink_options(bootstrap_servers, topic)).save()


def publish_to_table(records: DataFrame, path: str) -> None:
    """Append records to an envelope table partitioned by topic partition."""
    records.select("partition", "offset", "record_ts", "value").write.mode("append").partitionBy("partition").parquet(path)
