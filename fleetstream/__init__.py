"""fleetstream: vehicle-telemetry ingest and rollup jobs on Apache Spark.

The library turns landed topic tables (or live topic streams) of vehicle
messages into typed readings, sets bad records aside with a reason, averages
each vehicle's metrics over event-time windows, and writes the results to
tables.  Every transform is a plain ``DataFrame -> DataFrame`` function, so
the same code serves batch backfills and Structured Streaming queries.
"""

__version__ = "0.1.0"
