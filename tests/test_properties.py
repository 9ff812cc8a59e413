"""Properties of the rollup over generated records."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetstream.operators.readings import parse_records, parse_readings, readings, rejected_records
from fleetstream.operators.rollup import window_averages
from helpers import envelopes

metric = st.one_of(st.none(), st.floats(min_value=-1e4, max_value=1e4, allow_nan=False, width=32))
record = st.fixed_dictionaries({
    "vid": st.sampled_from(["A", "B", "a", " A"]),
    "t": st.integers(min_value=0, max_value=40),
    "speed": metric,
    "rpm": metric,
    "bad": st.sampled_from([None, None, None, "trunc", "nan", "no_ts"]),
    "copies": st.integers(min_value=1, max_value=2),
})


def _value(r):
    tele = {k: v for k, v in (("speed", r["speed"]), ("rpm", r["rpm"])) if v is not None}
    if r["bad"] == "nan":
        tele["speed"] = "NaN"
    msg = {"vehicleId": r["vid"], "telemetry": tele}
    if r["bad"] != "no_ts":
        msg["timestamp"] = "2024-01-01T00:00:00"
    text = json.dumps(msg)
    return text[:-3] if r["bad"] == "trunc" else text


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=30))
def test_rollup_laws(spark, records):
    rows = []
    for i, r in enumerate(records):
        rows += [(0, i, r["t"] * 0.7, _value(r))] * r["copies"]
    env = envelopes(spark, rows)
    good = parse_readings(env).toPandas()
    bad = rejected_records(env).count()
    assert len(good) + bad == len(records)  # accepted + rejected = distinct records
    out = window_averages(readings(parse_records(env))).toPandas()
    assert out["n"].sum() == len(good)  # counts add up to the readings
    for _, w in out.iterrows():
        start = w["window_start"]
        sel = good[(good["vehicle_id"] == w["vehicle_id"]) & (good["record_ts"] >= start)
                   & (good["record_ts"] < start + dt.timedelta(seconds=5))]
        assert len(sel) == w["n"]
        for col in ("speed", "rpm"):
            lo, hi = sel[col].min(), sel[col].max()
            tol = 1e-3 * max(1.0, abs(lo), abs(hi))
            assert lo - tol <= w[f"avg_{col}"] <= hi + tol  # min <= mean <= max
