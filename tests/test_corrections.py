"""Hand-worked results of rules that are easy to get wrong: nulls, repeats, exact counts, reruns."""

from __future__ import annotations

import datetime as dt

import pytest

from tideline.plans import audit, gaming, manufacturing, usage
from tideline.sources.landing import classify_lines

DAY, T0 = dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 12)


@pytest.mark.parametrize("line, good", [
    ('{"a":1}', True), (' {"a":1} ', True), ('{"a":1}{"b":2}', False), ('{"a":1} junk', False), ('{"a":1},{"b":2}', False),
    ('{"a":1}]', False), ('{"a":1}}', False), ('{"a":1},"b":2', False), ("[1]", False), ("", False)])
def test_a_line_is_one_json_object(spark, line, good):
    row = classify_lines(spark.createDataFrame([(line,)], "line string")).first()
    assert (row["_reason"] is None) == good


def test_null_quantity_adds_nothing_to_the_stock(spark):
    rows = [("1", None, DAY), ("2", 10, dt.date(2024, 3, 31)), ("3", 5, dt.date(2024, 3, 31)), ("4", 7, None)]
    orders = spark.createDataFrame([(o, "b", "c", "s", q, "x", 1, d, None, T0) for o, q, d in rows], (
        "order_id string, batch_id string, component string, site string, quantity int, supplier string, lead_time_days int, "
        "order_date date, expected_delivery date, _ingested_at timestamp"))
    got = {r.order_id: r.current_stock for r in manufacturing.enrich_orders(orders).collect()}
    assert got == {"1": 0, "2": 15, "3": 15, "4": None}


def test_fulfilment_counts_returns_and_corrections(spark):
    order = "order_id string, batch_id string, component string, site string, quantity int, supplier string, lead_time_days int, " \
            "order_date date, expected_delivery date, _ingested_at timestamp"
    orders = spark.createDataFrame([("1", "b", "c", "s", 10, "x", 1, DAY, DAY, T0), ("2", "b", "c", "s", None, "x", 1, DAY, None, T0)], order)
    later = T0 + dt.timedelta(days=1)
    receipts = spark.createDataFrame(
        [("a", "1", 9, T0), ("a", "1", 4, later), ("b", "1", -1, T0), ("c", "1", None, T0), ("d", "9", 3, T0)],
        "receipt_id string, order_id string, quantity int, _ingested_at timestamp")
    got = {r.order_id: tuple(r)[4:] for r in manufacturing.order_fulfilment_of(orders, receipts).collect()}
    assert got == {"1": (10, 3, 30.0, DAY, -31, True), "2": (None, 0, None, None, None, False)}


def test_null_product_keeps_its_usage(spark):
    rows = [(dt.date(2024, 3, 5), None, 2.5), (dt.date(2024, 3, 5), "SQL", 1.0), (dt.date(2024, 2, 5), "SQL", 1.0)]
    billing = spark.createDataFrame([(f"r{i}", *r) for i, r in enumerate(rows)],
                                    "record_id string, usage_date date, billing_origin_product string, usage_quantity double")
    got = {(r.month.month, r.billing_origin_product): r.total_units for r in usage.monthly_matrix(billing).collect()}
    assert got == {(3, None): 2.5, (2, None): 0.0, (3, "SQL"): 1.0, (2, "SQL"): 1.0}


def test_daily_players_are_exact(spark, sf001):
    from pyspark.sql import functions as F

    events = spark.read.parquet(f"{sf001}/player_events.parquet")
    want = {(r[0], r[1]): r[2] for r in events.groupBy(F.to_date("timestamp"), "game_title").agg(F.count_distinct("player_id")).collect()}
    assert {(r.event_date, r.game_title): r.dau for r in gaming.daily_active_players_approx(spark, sf001).collect()} == want


def test_findings_follow_the_configuration(spark, sf001):
    from tideline.sources.landing import WORKSPACE_PAYLOAD

    good = {"users": [{"userName": f"u{i}@corp.example.com"} for i in range(10)], "groups": [{"name": "admins", "members": ["u1@corp.example.com"]}],
            "clusters": [{"cluster_id": "c", "autotermination_minutes": 30, "enable_local_disk_encryption": True}],
            "policies": [{"name": "p", "definition": '{"mode": "SINGLE_USER"}'}], "ip_lists": [{"label": "office", "list_type": "ALLOW"}],
            "workspace_conf": {"maxTokenLifetimeDays": 30, "enableExportNotebook": False, "enableIpAccessLists": True, "enableResultsDownloading": False},
            "secrets": [{"scope": "s"}], "shares": [], "init_contents": ["echo"]}
    bad = {"clusters": good["clusters"] + [{"cluster_id": "d"}], "init_contents": ["password = 'made-up-for-test'"]}
    ws = spark.createDataFrame([("good", "us-gov-west", good), ("bad", "eu", bad)], _schema(WORKSPACE_PAYLOAD))
    found = {(r.workspace_url, r.check): r.observed for r in audit.security_checks(ws).collect()}
    assert not [c for w, c in found if w == "good"]
    assert found["bad", "scripts_with_credentials"] == 1 and found["bad", "clusters_with_plain_disks"] == 1
    assert {r.status for r in audit.framework_controls(ws).where("workspace_url = 'good'").collect()} == {"PASS"}


def _schema(payload):
    from pyspark.sql import types as T

    return T.StructType([T.StructField("workspace_url", T.StringType()), T.StructField("region", T.StringType()), T.StructField("payload", payload)])
