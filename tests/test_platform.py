"""Catalogue and referential checks on small tables in every folder layout."""

from __future__ import annotations

import pytest

from tideline.plans import platform


def test_catalogue_lists_all_layouts(spark, tmp_path):
    spark.range(7).repartition(2).write.parquet(str(tmp_path / "plain"))
    spark.range(3).coalesce(1).write.parquet(str(tmp_path / "named.parquet"))
    spark.range(5).coalesce(1).selectExpr("id", "id % 2 AS half").write.partitionBy("half").parquet(str(tmp_path / "silver" / "split"))
    got = {(r.schema_name, r.table_name): (r.row_count, r.files, r.size_bytes) for r in platform.catalog_overview(spark, str(tmp_path)).collect()}

    def size(folder):
        return sum(f.stat().st_size for f in (tmp_path / folder).rglob("*.parquet"))

    assert got == {("raw", "plain"): (7, 2, size("plain")), ("raw", "named"): (3, 1, size("named.parquet")), ("silver", "split"): (5, 2, size("silver/split"))}


def test_orphans_by_hand(spark, caplog):
    child = spark.createDataFrame([("a",), ("b",), ("b",), ("A",), (None,)], "key string")
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    checks = platform._orphans("child in parent", child, parent)
    assert [tuple(r) for r in checks.collect()] == [("child in parent", 4, 3, 2)]
    assert platform.enforce_reference_checks(checks, 3) is checks
    with pytest.raises(ValueError, match="3 orphan rows"):
        platform.enforce_reference_checks(checks, 2)
    platform.enforce_reference_checks(checks, 2, fail=False)
    assert "3 orphan rows" in caplog.text
