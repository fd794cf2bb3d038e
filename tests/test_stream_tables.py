"""Tables written by micro-batches, and transaction velocity over a stream that stops and goes on; all rows are made up."""

from __future__ import annotations

import datetime as dt
import glob
import random

from pyspark.sql import functions as F

from tideline.streaming import jobs

SCHEMA = "transaction_id string, customer_id string, timestamp timestamp, _ingested_at timestamp"


def test_a_batch_writes_no_more_files_than_cores(spark, tmp_path):
    jobs.write_batch(spark.range(1000).repartition(50), str(tmp_path / "t"), 3)
    assert len(glob.glob(f"{tmp_path}/t/_batch=3/*.parquet")) <= spark.sparkContext.defaultParallelism
    assert spark.read.parquet(str(tmp_path / "t")).agg(F.count("*"), F.sum("id")).first()[:] == (1000, 499500)


def expected(rows):
    first = {}
    for txn, customer, time, ingested in sorted(rows, key=lambda r: r[3]):
        if ingested <= time + dt.timedelta(days=6):
            first.setdefault(txn, (customer, time))
    out = {}
    for txn, (customer, time) in first.items():
        mine = [(t, k) for k, (c, t) in first.items() if c == customer]
        before = [t for t, k in mine if (t, k) < (time, txn)]
        near = sum(time - dt.timedelta(hours=1) <= t <= time for t, _ in mine)
        out[txn] = (near, int((time - max(before)).total_seconds()) if before else 86400)
    return out


def test_velocity_over_a_stopped_stream(spark, tmp_path):
    rng, start = random.Random(5), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        time = start + dt.timedelta(days=rng.randrange(40), minutes=rng.randrange(180))
        late = dt.timedelta(days=rng.choice([0, 0, 0, 1, 5, 6, 8]), seconds=rng.choice([0, 30]))
        rows.append((f"t{i}", rng.choice(["a", "b", None]) if i else "rare", time if i else start, time + late if i else start))
    rows.append(("late", "rare", start + dt.timedelta(days=39), start + dt.timedelta(days=40)))
    rows += [(t, c, time, ingested + dt.timedelta(hours=1)) for t, c, time, ingested in rows[::7]]
    rows.sort(key=lambda r: r[3])
    source, work, progress = (str(tmp_path / d) for d in ("in", "work", "progress"))
    schema = spark.createDataFrame([], SCHEMA).schema
    size = len(rows) // 4 + 1
    for stop in (2, 4):
        for k in range(stop - 2, stop):
            spark.createDataFrame(rows[k * size:(k + 1) * size], schema).coalesce(1).write.parquet(f"{source}/part-{k}")
        jobs.velocity_stream(spark, f"{source}/part-*", schema, work, progress)
        got = jobs.velocity_result(spark, work).collect()
        want = expected(rows[:stop * size])
        assert len(got) == len(want) and {r.transaction_id: (r.velocity_1h, r.time_since_last_txn) for r in got} == want
    # an old transaction is kept only if it is the latest of its customer before the watermark
    last = spark.read.parquet(f"{work}/kept").where("_batch = 3")
    assert last.count() < len(want) / 2
