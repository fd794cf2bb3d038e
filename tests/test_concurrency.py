"""Active players per game and five minutes on hand-made events."""

from __future__ import annotations

import datetime as dt

from tideline.streaming import jobs

T0 = dt.datetime(2024, 1, 1, 12)


def test_players_are_counted_once_without_gathering_them(spark):
    rows = [(T0 + dt.timedelta(minutes=m), game, player) for m, game, player in
            [(0, "a", "x"), (1, "a", "x"), (4, "a", "y"), (5, "a", "x"), (2, None, "x"), (3, "b", None)]]
    counted = jobs._windows(spark.createDataFrame(rows, "timestamp timestamp, game_title string, player_id string"))
    got = {(r.window_start, r.game_title): r.active_players for r in counted.collect()}
    assert got == {(T0, "a"): 2, (T0 + dt.timedelta(minutes=5), "a"): 1, (T0, None): 1, (T0, "b"): 0}
    assert "collect_set" not in counted._jdf.queryExecution().toString()
