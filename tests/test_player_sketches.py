"""Players of any range of days from stored daily sketches; large running stocks."""

from __future__ import annotations

import datetime as dt

import pytest

from tideline.plans.gaming import player_sketches, players_of
from tideline.plans.manufacturing import ORDER_COLUMNS, enrich_orders
from tideline.sources import read_table


def test_any_range_of_days_is_within_two_percent(spark, tmp_path):
    # made-up events: every player plays on several days
    events = spark.range(200_000).selectExpr("concat('p', id % 37000) AS player_id", "'chess' AS game_title",
                                             "timestamp'2025-01-01' + make_interval(0, 0, 0, int(id * 7 % 20)) AS timestamp")
    player_sketches(events).write.parquet(str(tmp_path / "sketches"))
    stored = spark.read.parquet(str(tmp_path / "sketches"))
    for first, last in ((1, 1), (1, 2), (5, 11), (1, 20)):
        days = f"BETWEEN '2025-01-{first:02}' AND '2025-01-{last:02}'"
        want = events.where(f"to_date(timestamp) {days}").select("player_id").distinct().count()
        assert players_of(stored.where(f"event_date {days}"), "game_title").first().players == pytest.approx(want, rel=0.02)


def test_stock_of_billions_is_reported(spark, sf0001):
    order = read_table(spark, sf0001, "erp_orders").limit(1).select(*ORDER_COLUMNS)
    day = dt.date(2025, 1, 1)
    kinds = dict(order.dtypes)
    large = order.crossJoin(spark.range(3)).drop("id").selectExpr(*[
        f"CAST({ {'quantity': 2_000_000_000, 'order_date': repr(str(day))}.get(c, c) } AS {kinds[c]}) AS {c}" for c in ORDER_COLUMNS])
    rows = enrich_orders(large, day).collect()
    assert [(r.current_stock, r.days_of_stock) for r in rows] == [(2**31 - 1, 18)] * 3
