"""Vector links and components against all pairs in numpy."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tideline.llm import embeddings

VECTORS = "vec_id long, embedding array<float>"


def expected(rows, least=0.95):
    width = max([len(v) for _, v in rows if v is not None], default=1)
    good = [i for i, (k, v) in enumerate(rows) if k is not None and v is not None and None not in v
            and np.isfinite(v).all() and np.any(v)]
    units = np.array([list(rows[i][1]) + [0.0] * (width - len(rows[i][1])) for i in good], float).reshape(-1, width)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= least
    root = np.array([rows[i][0] for i in good])
    while len(good):
        new = np.where(linked, root, 2**62).min(axis=1)
        if (new == root).all():
            break
        root = new
    out = {i: (int(linked[k].sum()) - 1, int(root[k])) for k, i in enumerate(good)}
    return sorted(((k, *out.get(i, (0, k)), out.get(i, (0, k))[1] == k) for i, (k, _) in enumerate(rows)), key=repr)


def check(df):
    rows = [(r.vec_id, r.embedding) for r in df.select("vec_id", "embedding").collect()]
    got = sorted((tuple(r) for r in embeddings.near_vectors(df).collect()), key=repr)
    assert got == expected(rows)


@pytest.mark.parametrize("interval", [4096, 64])
def test_embeddings(spark, sf001, monkeypatch, interval):
    monkeypatch.setattr(embeddings, "INTERVAL", interval)
    check(spark.read.parquet(os.path.join(sf001, "embeddings.parquet")))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0, 0.0]), (2, [2.0, 0.0, 0.0]), (3, [1.0, 0.0, 0.0]), (4, [0.0, 0.0, 0.0]), (5, None), (6, [1.0, None, 0.0]),
            (7, [nan, 0.0, 1.0]), (8, [inf, 0.0, 1.0]), (9, [1.0]), (10, []), (None, [1.0, 0.0, 0.0]), (11, [-1.0, 0.0, 0.0]),
            (12, [1.0, 0.3, 0.0]), (13, [1.0, 0.6, 0.0]), (13, [1.0, 0.6, 0.0]), (14, [1e-38, 0.0, 3e38])]
    check(spark.createDataFrame(rows, VECTORS))


def test_dense_group_in_small_intervals(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "INTERVAL", 50)
    rng = np.random.default_rng(2)
    center = rng.normal(size=16)
    rows = [(i, (center + rng.normal(size=16) * 0.25).tolist()) for i in range(400)] + [(1000 + i, rng.normal(size=16).tolist()) for i in range(300)]
    check(spark.createDataFrame(rows, VECTORS))


def test_empty_table(spark):
    assert embeddings.near_vectors(spark.createDataFrame([], VECTORS)).count() == 0
