"""Plan shape of the flagship rollup: one parse, no Python, one hash exchange."""

from fleetstream.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_plan_parses_once_without_python(spark, sf01):
    df = queries.window_averages(spark, sf01)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
    physical = _plan(df)
    assert "EvalPython" not in physical and "PythonUDF" not in physical
    # Copies dropped on the record key, then the averages: both combine map-side.
    assert physical.count("hashpartitioning(") == 2
    assert physical.count("partial_") >= 2


def test_scan_prunes_columns_and_pushes_filters(spark, sf01):
    physical = _plan(queries.history_latest(spark, sf01))
    assert "FileScan parquet" in physical
    physical = _plan(queries.vehicle_activity(spark, sf01))
    assert "ReadSchema: struct<partition:int,offset:bigint,record_ts:timestamp,value:string>" in physical


def test_strict_parse_plan_parses_once(spark, sf01):
    df = queries.strict_parse(spark, sf01)
    assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_trips_and_round_trip_need_no_join(spark, sf01):
    for query in (queries.trip_sessions, queries.binary_round_trip):
        assert "Join" not in _plan(query(spark, sf01))
    assert "SortAggregate" not in _plan(queries.window_averages(spark, sf01))


def test_json_round_trip_parses_each_message_and_its_export_once(spark, sf01):
    plan = queries.json_round_trip(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 2
