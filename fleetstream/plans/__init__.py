"""Named queries over a folder of tables, and the jobs that write results.

``fleetstream.plans.queries`` holds one function per named query, each taking
``(spark, tables_dir)`` and returning a DataFrame.  The ``.sql`` files beside
it state, for DuckDB, what some of those queries return; tests compare the
two.
"""
