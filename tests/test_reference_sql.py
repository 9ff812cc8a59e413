"""Queries against their DuckDB statements over the real tables."""

import pytest

from compare import assert_frames_match, duck_rows, duckdb_over, spark_rows
from fleetstream.plans import queries as q
from fleetstream.plans.reference import available, reference_sql

PO = ["partition", "offset"]
VW = ["vehicle_id", "window_start"]
KEYS = {
    "parse_readings": PO, "rejected_records": PO, "quarantine_job": PO, "distinct_records": PO, "topic_scan": PO,
    "payload_time_parse": PO, "event_time_repair": PO, "watermark_trace": PO, "drop_late": PO,
    "window_averages": VW, "window_averages_device_time": VW, "window_averages_minute": VW,
    "rollup_of_rollups": VW, "rollup_backfill": VW, "window_averages_on_time": VW, "open_windows": VW,
    "stream_window_averages": VW, "rollup_job": VW, "fan_out_sinks": VW, "rollup_table_write": VW,
    "history_latest": VW, "history_rewrites": VW, "history_gap_check": VW, "window_zscores": VW,
    "fleet_window_averages": ["window_start"], "messages_per_window": ["window_start"],
    "stream_fleet_window_averages": ["window_start"],
    "vehicle_activity": ["vehicle_id"], "odometer_span": ["vehicle_id"], "last_known_position": ["vehicle_id"],
    "vehicle_state_stream": ["vehicle_id"],
    "vehicle_daily_summary": ["vehicle_id", "day"], "trip_sessions": ["vehicle_id", "trip_start"],
    "hot_vehicles": ["rank"], "top_speed_vehicles": ["rank"], "speed_histogram": ["bin"],
    "reject_reason_counts": ["partition", "reason"], "dtc_code_counts": ["code"], "field_presence": ["field"],
    "vehicle_id_variants": ["normal_id"], "approx_vehicles_per_minute": ["minute"],
    "duplicate_deliveries": ["value", "record_ts"],
    "sink_replay_cleanup": ["vehicleId", "avg_speed", "avg_rpm", "avg_fuel_level", "avg_engine_temp",
                            "avg_battery_voltage", "avg_odometer"],
}


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, sf01, name):
    con = duckdb_over(sf01)
    got = spark_rows(getattr(q, name)(spark, sf01))
    want = duck_rows(con, reference_sql(name))
    assert_frames_match(got, want, KEYS.get(name, sorted(got.columns)))
