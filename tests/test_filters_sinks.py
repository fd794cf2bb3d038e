"""Report filters and table sinks on small rows built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.filters import in_sets, last_days, optional_equals, prefix_any, search
from tideline.plans import refresh, risk
from tideline.sources.sinks import append_snapshot, create_table_ddl, merge_table, stored_table


def test_filters_combine_as_documented(spark):
    rows = [("b1", "LOAD", "PREMIUM_JOBS", "Pump A"), ("b1", "PACK", "STANDARD_SQL", None),
            ("b2", "LOAD", None, "pump b"), (None, "LOAD", "PREMIUM_SQL", "Valve")]
    df = spark.createDataFrame(rows, "batch string, station string, sku string, name string")
    assert df.where(optional_equals({"batch": "b1", "station": None})).count() == 2
    assert df.where(in_sets({"station": ["LOAD"], "batch": []})).count() == 3
    assert df.where(search("PUMP", ["name", "sku"])).count() == 2
    assert df.where(prefix_any("sku", ["PREMIUM_"])).count() == 2


def test_last_days_keeps_everything_for_zero(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1),), (dt.date(2024, 3, 30),)], "d date")
    assert last_days(df, "d", 0, dt.date(2024, 4, 1)).count() == 2
    assert last_days(df, "d", 7, dt.date(2024, 4, 1)).count() == 1


def test_ddl_and_snapshot_replace_only_their_snapshot(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.DoubleType())])
    ddl = create_table_ddl("gold.kpis", schema, comment="it's a KPI table", partitioned_by=["k"])
    assert ddl.startswith("CREATE TABLE IF NOT EXISTS gold.kpis (k STRING,v DOUBLE) USING parquet")
    path = os.path.join(tempfile.mkdtemp(prefix="tideline-test-"), "snap")
    df = spark.createDataFrame([("a", 1.0)], schema)
    append_snapshot(df, path, "s1")
    append_snapshot(df, path, "s2")
    append_snapshot(df.union(df), path, "s1")
    counts = {r["snapshot_id"]: r["count"] for r in spark.read.parquet(path).groupBy("snapshot_id").count().collect()}
    assert counts == {"s1": 2, "s2": 1}


def test_merge_keeps_the_latest_version_of_each_key(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tideline-test-"), "orders")
    schema = "order_id string, quantity int, _ingested_at timestamp"
    day = [dt.datetime(2024, 3, d) for d in (1, 2, 3)]
    first = spark.createDataFrame([("a", 1, day[1]), ("b", None, day[0]), ("b", None, day[0])], schema)
    second = spark.createDataFrame([("a", 9, day[0]), ("b", 0, day[2]), ("c", -4, day[0])], schema)
    want = {("a", 1, day[1]), ("b", 0, day[2]), ("c", -4, day[0])}
    assert stored_table(spark, path) is None
    assert merge_table(first, path, "order_id").count() == 2
    for _ in range(2):  # the second merge of the same rows changes nothing
        rows = merge_table(second, path, "order_id").collect()
        assert len(rows) == 3 and set(map(tuple, rows)) == want


def test_risk_history_grows_and_gives_the_trend(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="tideline-test-"), "risk_summary")
    assert refresh.write_layer_table(spark, sf0001, path, risk.risk_summary, "history") == 1
    assert refresh.write_layer_table(spark, sf0001, path, risk.risk_summary, "history") == 2
    assert {r["risk_trend"] for r in spark.read.parquet(path).collect()} == {"Stable"}
    lower = spark.read.parquet(path).withColumn("total_financial_risk", F.col("total_financial_risk") - 0.6)
    assert risk.risk_summary(spark, sf0001, lower).first()["risk_trend"] == "Increasing"
