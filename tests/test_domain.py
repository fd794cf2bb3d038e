"""Domain jobs on small hand-made rows with hand-computed results (odd rows included)."""

from __future__ import annotations

import datetime as dt

import pytest

from tideline.functions import great_circle_km
from tideline.plans.manufacturing import enrich_orders, score_anomaly_rules
from tideline.sources import landing

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
TELEMETRY = ("event_id string, timestamp timestamp, asset_id string, site string, machine_type string, "
             "vibration_hz double, temp_c double, spindle_rpm double, tool_wear_index double, feed_rate double")


def test_anomaly_rule_flags_confidence_and_driver(spark):
    nan = float("nan")
    rows = [
        ("a", T0, "x", "S", "m", 50.0, 60.0, 8000.0, 0.5, 250.0),   # vibration over, deviation 0.6667
        ("b", T0, "x", "S", "m", 30.0, 90.0, 8000.0, 0.9, 250.0),   # temp and wear over
        ("c", T0, "x", "S", "m", None, 60.0, 8000.0, 0.5, 250.0),   # unknown vibration
        ("d", T0, "x", "S", "m", 30.0, nan, 8000.0, 0.5, 250.0),    # NaN temp counts as over and wins
        ("e", T0, "x", "S", "m", 30.0, 65.0, 8000.0, 0.5, None),    # feed unknown: nobody wins, feed_rate
    ]
    out = {r["event_id"]: r for r in score_anomaly_rules(spark.createDataFrame(rows, TELEMETRY)).collect()}
    assert out["a"]["is_anomalous"] is True and out["a"]["anomaly_confidence"] == pytest.approx(0.3333)
    assert out["a"]["top_driver"] == "vibration_hz" and out["a"]["top_driver_value"] == pytest.approx(0.6667)
    assert out["b"]["anomaly_confidence"] == pytest.approx(0.6667)
    assert out["b"]["top_driver"] == "tool_wear_index"
    assert out["c"]["is_anomalous"] is None and out["c"]["anomaly_confidence"] is None
    assert out["c"]["top_driver"] == "temp_c"
    assert out["d"]["is_anomalous"] is True and out["d"]["top_driver"] == "temp_c"
    assert out["e"]["top_driver"] == "feed_rate" and out["e"]["top_driver_value"] is None


def test_enriched_orders_running_stock_with_ties_and_null_dates(spark):
    schema = ("order_id string, batch_id string, component string, site string, quantity int, supplier string, "
              "lead_time_days int, order_date date, expected_delivery date, _ingested_at timestamp")
    d = dt.date
    rows = [("o1", "b", "gear", "S1", 100, "x", 5, d(2024, 3, 30), None, T0),
            ("o2", "b", "gear", "S1", 50, "x", 5, d(2024, 3, 30), None, T0),      # tie: shares the cum of 150
            ("o3", "b", "gear", "S1", None, "x", 5, d(2024, 3, 31), None, T0),    # null quantity adds nothing
            ("o4", "b", "gear", "S1", 10, "x", 5, None, None, T0)]                # null date: null results
    out = {r["order_id"]: r for r in enrich_orders(spark.createDataFrame(rows, schema), d(2024, 4, 1)).collect()}
    # cum 150, consumed round(150*0.02*2)=6, stock 144, rate max(3.0,1)=3, days 48 -> OK
    assert (out["o1"]["current_stock"], out["o1"]["days_of_stock"], out["o1"]["stock_status"]) == (144, 48, "OK")
    assert out["o2"]["current_stock"] == 144
    # o3: cum 150, consumed round(150*0.02*1)=3, stock 147, days 49
    assert out["o3"]["current_stock"] == 147 and out["o3"]["days_of_stock"] == 49
    assert out["o4"]["current_stock"] is None and out["o4"]["stock_status"] is None


def test_great_circle_distance(spark):
    df = spark.createDataFrame([(40.7128, -74.0060, 51.5074, -0.1278)], "a double, b double, c double, d double")
    km = df.select(great_circle_km("a", "b", "c", "d").alias("km")).first()["km"]
    assert km == pytest.approx(5570, rel=0.01)


def test_landing_lines_are_typed_quarantined_and_counted_once(spark):
    # made-up landing lines for the test: one good line, a copy of its file, a wrong-typed field,
    # a number for a text field, an unknown field, a truncated line and an empty line
    lines = [
        ("market_data", "f1", 1, T0, '{"record_id": "r1", "timestamp": "2024-01-02T03:04:05.000Z", "price": 10.5}'),
        ("market_data", "f1", 1, T0 + dt.timedelta(days=2), '{"record_id": "r1", "timestamp": "2024-01-02T03:04:05.000Z", "price": 10.5}'),
        ("market_data", "f1", 2, T0, '{"record_id": "r2", "price": "ten", "ticker": 42, "schema_rev": 2}'),
        ("market_data", "f2", 1, T0, '{"record_id": "r3", "pri'),
        ("market_data", "f2", 2, T0, ""),
    ]
    df = spark.createDataFrame(lines, "source string, file_name string, line_no long, arrived_at timestamp, line string")
    classified = landing.classify_lines(landing.distinct_deliveries(df))
    summary = landing.ingest_summary(classified).first()
    assert (summary["lines"], summary["accepted"], summary["quarantined"], summary["files"]) == (4, 2, 2, 2)
    rows = {r["record_id"]: r for r in landing.parse_source(classified, "market_data").collect()}
    assert rows["r1"]["price"] == 10.5 and rows["r1"]["timestamp"] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert rows["r2"]["price"] is None and rows["r2"]["ticker"] == "42"
    assert rows["r2"]["_extra"] is not None and "schema_rev" in rows["r2"]["_extra"]
    reasons = {r["line_no"]: r["reason"] for r in landing.quarantine(classified).collect()}
    assert reasons == {1: landing.REASON_NOT_OBJECT, 2: landing.REASON_EMPTY}


def test_compliance_trend_halves_match_brute_force(spark, sf001):
    from tideline.plans.risk import compliance_of_scans
    from tideline.sources.landing import bronze_records

    scans = bronze_records(spark, sf001, "compliance_scans")
    got = {r["scan_id"]: r["trend"] for r in compliance_of_scans(scans).collect()}
    groups = {}
    for r in scans.select("scan_id", "timestamp", "framework", "domain", "status").collect():
        groups.setdefault((r["framework"], r["domain"]), []).append(r)
    for rows in groups.values():
        rows.sort(key=lambda r: (r["timestamp"], r["scan_id"]))
        k = len(rows) // 2
        fails = [(r["status"] or "").strip().upper() == "FAIL" for r in rows]
        f1, f2 = sum(fails[:k]), sum(fails[k:])
        want = "Improving" if f2 < f1 else "Degrading" if f2 > f1 else "Stable"
        assert all(got[r["scan_id"]] == want for r in rows)
