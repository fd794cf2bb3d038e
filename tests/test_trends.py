"""Growth, performance, delivery, drift and identity reports against brute force and hand-worked rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from tideline.plans import gaming, kpis, manufacturing, screening

T0 = dt.datetime(2024, 1, 1, 12)


def test_active_players_equal_brute_force(spark):
    rng = random.Random(2)
    rows = [(f"e{i}", T0 + dt.timedelta(days=rng.randrange(80)), rng.choice(["a", "b", "c", "d", None]), rng.choice(["g", None]), "r", T0) for i in range(150)]
    events = spark.createDataFrame(rows, "event_id string, timestamp timestamp, player_id string, game_title string, region string, _ingested_at timestamp")
    played = defaultdict(set)
    for _, t, player, game, _, _ in rows:
        played[game, t.date()].add(player)

    def active(game, day, n):
        return set().union(*[played.get((game, day - dt.timedelta(days=k)), set()) for k in range(n)]) - {None}

    want = {}
    for game, day in played:
        new = active(game, day, 1) - active(game, day - dt.timedelta(days=1), 100)
        dau = len(active(game, day, 1))
        want[game, day] = (dau, len(active(game, day, 7)), len(active(game, day, 30)), len(new), dau - len(new))
    assert {(r[1], r[0]): tuple(r[3:]) for r in gaming.rolling_players(events).collect()} == want


def test_supplier_performance_by_hand(spark):
    def day(n):
        return dt.date(2024, 3, n)

    orders = [("1", 10, " Acme", day(1), day(10)), ("2", 10, "ACME ", day(1), day(10)), ("3", 5, "acme", day(1), dt.date(2024, 5, 1)), ("4", 0, "acme", day(1), day(2))]
    receipts = [("a", "1", day(4), 6), ("b", "1", day(9), 4), ("c", "2", day(8), 9), ("d", "2", day(12), 1), ("e", "3", None, 2), ("f", "9", day(3), 7)]
    orders = spark.createDataFrame([(o, "b", "c", "s", q, s, 1, a, b, T0) for o, q, s, a, b in orders], (
        "order_id string, batch_id string, component string, site string, quantity int, supplier string, lead_time_days int, "
        "order_date date, expected_delivery date, _ingested_at timestamp"))
    receipts = spark.createDataFrame([(*r, T0) for r in receipts], "receipt_id string, order_id string, received_date date, quantity int, _ingested_at timestamp")
    row, = manufacturing.supplier_performance(orders, receipts).collect()
    assert tuple(row) == ("acme", "c", 3, 2, 1, 50.0, 9.5, pytest.approx(math.sqrt(4.5)), 3)


def test_drift_equals_brute_force(spark):
    rng = random.Random(4)
    old, new = [round(rng.gauss(10, 3)) * 1.0 for _ in range(200)], [round(rng.gauss(12, 3)) * 1.0 for _ in range(150)]
    rows = [(f"{m}-{i}", dt.datetime(2024, m, 5), None, v, 1.0, float("nan"), None, float(m), T0) for m, vs in ((1, old), (3, new)) for i, v in enumerate(vs)]
    columns = "event_id string, timestamp timestamp, machine_type string, " + ", ".join(f"{s} double" for s in manufacturing.SENSORS) + ", _ingested_at timestamp"
    got = {r.sensor: r for r in manufacturing.drift_of(spark.createDataFrame(rows, columns)).collect()}
    edges = [sorted(old)[math.ceil(i * len(old) / 10) - 1] for i in range(1, 10)]

    def shares(values):
        return [max(sum(sum(e < v for e in edges) == k for v in values) / len(values), 0.0001) for k in range(10)]

    want = sum((c - b) * math.log(c / b) for b, c in zip(shares(old), shares(new)))
    assert got["vibration_hz"].psi == pytest.approx(want) and (got["vibration_hz"].baseline_rows, got["vibration_hz"].current_rows) == (200, 150)
    assert got["temp_c"].psi == 0 and set(got) == {"vibration_hz", "temp_c", "feed_rate"}


def test_identities_join_through_others(spark):
    """The identifiers are made up for the test."""
    rows = [(5, "A1", ("x", "y", "1990", "s1"), 1), (3, "A1", (None, "y", None, " "), 0), (9, None, ("X", "Y", "1990", None), None),
            (7, " ", ("z", "y", "1990", " "), 1), (2, None, None, 0), (8, "A2", (None, None, None, "s1"), 1)]
    apps = spark.createDataFrame(rows, "application_id long, a_number string, applicant struct<family_name: string, given_name: string, date_of_birth: string, ssn: string>, is_fraud int")
    got = {tuple(r) for r in screening.suspected_identities(apps).collect()}
    assert got == {(i, 3, 4, 2) for i in (3, 5, 8, 9)} | {(7, 7, 1, 1), (2, 2, 1, 0)}


def test_alert_labels_follow_the_level(spark):
    apps = spark.createDataFrame([(i,) for i in range(5)], "application_id long")
    alerts = spark.createDataFrame([(0, 70, "CRITICAL", 3), (1, 40, "HIGH", 2), (2, 10, "MEDIUM", 1), (3, 3, "LOW", 1)],
                                   "application_id long, risk_score int, risk_level string, total_flags long")
    got = sorted(tuple(r) for r in screening.labels_from_alerts(apps, alerts).collect())
    assert got == [(0, 70, 3, 1, 3), (1, 40, 2, 1, 2), (2, 10, 1, 0, 1), (3, 3, 1, 0, 0), (4, 0, 0, 0, 0)]


def test_a_failing_kpi_does_not_stop_the_others(spark, sf001):
    def good(session, root):
        return session.sql("SELECT 3 AS n, 1.5D AS x, 'text' AS label, CAST(NULL AS int) AS missing")

    def bad(session, root):
        return session.sql("SELECT CAST(raise_error('made up for the test') AS int) AS n")

    queries = {"orders": "SELECT count(*) FROM erp_orders", "none": "SELECT 1 WHERE false", "broken": "SELECT nothing FROM nowhere", "word": "SELECT 'abc'"}
    got = dict(tuple(r) for r in kpis.kpi_registry(spark, sf001, queries, {"bad": bad, "good": good}).collect())
    orders = spark.read.parquet(f"{sf001}/erp_orders.parquet").count()
    assert got == {"bad.n": None, "good.n": 3.0, "good.x": 1.5, "good.missing": None, "orders": float(orders), "none": None, "broken": None, "word": None}


def test_churn_model_gets_its_inputs(spark, sf001):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import Vectors

    rows = [(Vectors.dense(float(d), 0.0, 0.0, 0.0), float(d > 40)) for d in range(80)]
    model = LogisticRegression(regParam=0.01).fit(spark.createDataFrame(rows, ["features", "label"]))
    events = spark.read.parquet(f"{sf001}/player_events.parquet")
    got = gaming.profile_players(events, churn_model=model).collect()
    by_days = sorted((r.days_since_last_login, r.churn_risk_score) for r in got)
    assert got and [p for _, p in by_days] == sorted(p for _, p in by_days) and by_days[0][1] < 0.5 < by_days[-1][1]
