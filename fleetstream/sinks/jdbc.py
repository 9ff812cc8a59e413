"""The eight-column warehouse row through a JDBC connection.

Each streaming batch is appended to a staging table together with its key
(vehicle_id, window_start) and an id of its own for every attempt, then merged
into the target in one statement and cleared from the staging table.  A batch
retried after a failure merges only the rows of its last attempt, and updates
those it already wrote instead of adding copies.  Works with any database whose JDBC driver
is on the classpath and that supports ``MERGE``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.schema import AVG_COLUMNS

MERGE_TEMPLATE = """
MERGE INTO {target} t
USING (SELECT * FROM {staging} WHERE attempt = '{attempt}') s
ON t.vehicle_id = s.vehicle_id AND t.window_start = s.window_start
WHEN MATCHED THEN UPDATE SET {updates}
WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({values})
"""

SINK_COLUMNS = ("vehicle_id", "window_start", "vehicleId", *AVG_COLUMNS, "timestamp")


def _execute(spark, url: str, properties: dict, sql: str) -> None:
    jvm = spark._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.execute(sql)
        stmt.close()
    finally:
        conn.close()


def jdbc_merge_writer(url: str, target: str, staging: str, properties: dict | None = None):
    """``foreachBatch`` function writing rollup rows as eight-column sink rows."""
    props = dict(properties or {})

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        rows = batch.select(
            "vehicle_id", "window_start", F.col("vehicle_id").alias("vehicleId"), *AVG_COLUMNS,
            F.current_timestamp().alias("timestamp"), F.lit(batch_id).cast("long").alias("batch_id"),
            F.lit(attempt).alias("attempt"),
        )
        rows.write.jdbc(url, staging, mode="append", properties=props)
        cols = [c if c != "timestamp" else '"timestamp"' for c in SINK_COLUMNS]
        sql = MERGE_TEMPLATE.format(
            target=target, staging=staging, attempt=attempt,
            updates=", ".join(f"{c} = s.{c}" for c in cols[2:]),
            columns=", ".join(cols), values=", ".join(f"s.{c}" for c in cols),
        )
        _execute(batch.sparkSession, url, props, sql)
        _execute(batch.sparkSession, url, props, f"DELETE FROM {staging} WHERE batch_id = {int(batch_id)}")

    return write
