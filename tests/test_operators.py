"""Operators against brute-force versions on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideline.operators import first_delivery, latest_version, lower_median, percent_rank_avg
from tideline.operators.metrics import binary_metrics, exact_percentiles

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_first_and_latest_delivery_pick_by_ingest_time(spark):
    rows = [("a", 1, T0), ("a", 2, T0 + dt.timedelta(hours=1)), ("a", 2, T0 + dt.timedelta(hours=1)),
            ("b", 5, T0), (None, 7, T0), (None, 8, T0 + dt.timedelta(days=1))]
    df = spark.createDataFrame(rows, "k string, v int, _ingested_at timestamp")
    first = {r["k"]: r["v"] for r in first_delivery(df, "k").collect()}
    last = {r["k"]: r["v"] for r in latest_version(df, "k").collect()}
    assert first == {"a": 1, "b": 5, None: 7}
    assert last == {"a": 2, "b": 5, None: 8}


def test_lower_median_matches_sorted_values(spark):
    rng = random.Random(1)
    rows = [(f"g{rng.randint(0, 4)}", float(rng.choice([1, 2, 2, 3, 5, 8]))) for _ in range(200)]
    rows += [("g0", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r["x_median"] for r in lower_median(df, "g", "x").collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(x for k, x in rows if k == g and x is not None)
        if vals:
            assert got[g] == vals[(len(vals) + 1) // 2 - 1]
        else:
            assert g not in got


def test_exact_percentiles_match_linear_interpolation(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(size=101) * 10, 1)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "x double")
    got = exact_percentiles(df, "x", [0.25, 0.5, 0.99]).first()
    for p, name in [(25, "p25"), (50, "p50"), (99, "p99")]:
        assert got[name] == pytest.approx(np.percentile(vals, p), abs=1e-9)


def test_percent_rank_average_ties(spark):
    vals = [3.0, 1.0, 3.0, 2.0, 3.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, x double")
    got = {r["id"]: r["r"] for r in percent_rank_avg(df, "x", "r").collect()}
    # pandas rank(pct=True) with average ties: 1 -> 1/5, 2 -> 2/5, the three 3s -> 4/5
    assert got == {0: 0.8, 1: 0.2, 2: 0.8, 3: 0.4, 4: 0.8}


def _brute_metrics(s, y):
    P, N = sum(y), len(y) - sum(y)
    ts = sorted(set(s), reverse=True)
    ap, prev_r = 0.0, 0.0
    best = None
    for t in ts:
        tp = sum(1 for a, b in zip(s, y) if a >= t and b == 1)
        fp = sum(1 for a, b in zip(s, y) if a >= t and b == 0)
        r, p = tp / P, tp / (tp + fp)
        ap += (r - prev_r) * p
        prev_r = r
        if tp + fp < len(y):
            f2 = 5 * p * r / (4 * p + r) if (p + r) > 0 else 0.0
            if best is None or f2 > best[0] or (f2 == best[0] and t > best[1]):
                best = (f2, t)
    auc = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a, ya in zip(s, y) if ya == 1
              for b, yb in zip(s, y) if yb == 0) / (P * N)
    return ap, auc, best


def test_binary_metrics_match_brute_force(spark):
    rng = random.Random(7)
    s = [float(rng.choice([0, 5, 10, 30, 30, 60])) for _ in range(120)]
    y = [1 if (v >= 30 and rng.random() < 0.6) or rng.random() < 0.1 else 0 for v in s]
    df = spark.createDataFrame(list(zip(s, y)), "s double, y int")
    got = binary_metrics(df, "s", "y").first()
    ap, auc, best = _brute_metrics(s, y)
    assert got["pr_auc"] == pytest.approx(ap)
    assert got["roc_auc"] == pytest.approx(auc)
    assert got["best_threshold"] == best[1]
    assert got["best_f2"] == pytest.approx(best[0])


def _random_graph(seed=5, n=40, m=60, isolated=5):
    rng = random.Random(seed)
    verts = [f"v{i}" for i in range(n)]
    edges = set()
    while len(edges) < m:
        a, b = rng.sample(verts[: n - isolated], 2)
        edges.add(tuple(sorted((a, b))))
    return verts, sorted(edges)


def test_trailing_count_and_gap_match_brute_force_across_buckets(spark):
    from tideline.operators.windows import trailing_count_and_gap

    rng = random.Random(9)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else rng.choice(["a", "b", None])
        rows.append((f"t{i:04d}", key, rng.randint(0, 5 * 7200)))
    rows.append(("t9999", "hot", rows[1][2]))  # a tie in time with another row of the same key
    df = spark.createDataFrame(rows, "id string, k string, s long")
    out = trailing_count_and_gap(df, "k", "s", ["s", "id"], 3600, "cnt", "gap", bucket=7200)
    got = {r["id"]: (r["cnt"], r["gap"]) for r in out.collect()}
    assert len(got) == len(rows)
    for rid, k, s in rows:
        same = [(s2, i2) for i2, k2, s2 in rows if k2 == k]
        cnt = sum(1 for s2, _ in same if s - 3600 <= s2 <= s)
        before = [x for x in same if x < (s, rid)]
        gap = s - max(before)[0] if before else None
        assert got[rid] == (cnt, gap), rid


def test_symmetric_range_counts_match_brute_force(spark):
    from tideline.operators.windows import symmetric_range_counts

    rng = random.Random(4)
    rows = [(i, "hot" if i % 2 else rng.choice(["a", "b", None]), rng.randint(0, 400)) for i in range(300)]
    rows.append((999, "hot", None))
    df = spark.createDataFrame(rows, "id long, k string, d long")
    got = {r["id"]: (r["c_7"], r["c_90"]) for r in symmetric_range_counts(df, "k", "d", "id", [7, 90], "c").collect()}
    for i, k, d in rows:
        if k is None or d is None:
            assert i not in got
            continue
        same = [d2 for _, k2, d2 in rows if k2 == k and d2 is not None]
        assert got[i] == (sum(1 for x in same if abs(x - d) <= 7), sum(1 for x in same if abs(x - d) <= 90)), i


def test_running_counts_per_group_match_brute_force(spark):
    from tideline.operators.selection import running_counts

    rng = random.Random(12)
    rows = [(rng.choice(["a", "b", None]), float(rng.randint(0, 60))) for _ in range(600)]
    counts = spark.createDataFrame(rows, "g string, x double").groupBy("g", "x").agg(F.count("*").alias("c"))
    for r in running_counts(counts, "x", "c", "g").collect():
        same = [x for g, x in rows if g == r["g"]]
        assert r["_below"] == sum(1 for x in same if x < r["x"])
        assert r["_n"] == len(same)


def test_running_counts_over_all_magnitudes(spark):
    from tideline.operators.selection import running_counts

    rng = random.Random(5)
    values = [rng.choice([-1, 1]) * 10 ** rng.uniform(-12, 15) for _ in range(400)] + [0.0, float("inf"), float("-inf")]
    df = spark.createDataFrame([(x,) for x in values + values[:50] + [float("nan")]], "x double")
    got = {r["x"]: r["_below"] for r in running_counts(df.groupBy("x").agg(F.count("*").alias("c")), "x", "c").collect()}
    everything = values + values[:50]
    assert [got[x] for x in values] == [sum(y < x for y in everything) for x in values]
    assert max(got.values()) == len(everything)  # NaN is above every number


def test_running_counts_do_not_depend_on_exchange_reuse(spark):
    from tideline.operators.selection import running_counts

    counts = spark.range(1_000_000).select((F.col("id") * 0.37).alias("x"), F.lit(1).alias("c"))
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            wrong = running_counts(counts, "x", "c").where(F.col("_below") != F.round(F.col("x") / 0.37)).count()
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
        assert wrong == 0
