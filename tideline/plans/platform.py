"""Run-level checks and catalogue views: row counts, referential checks, schema overview.

These are the smoke and post-load validations of a run: how many rows every
input holds (tolerating missing tables), which child rows point at parents
that do not exist, and an overview of the tables a warehouse folder holds.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.sources import read_table, try_read_table
from tideline.sources.landing import bronze_source

log = logging.getLogger(__name__)

INPUT_TABLES = ["telemetry", "inspections", "erp_orders", "card_txns", "account_snapshots", "player_events",
                "admissions", "vitals", "landing_lines", "applications", "query_history", "billing_usage"]


def row_counts(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Row count per listed table; a table that cannot be read gets a null count."""
    names = tables or INPUT_TABLES
    parts = []
    for name in names:
        df = try_read_table(spark, root, name)
        if df is None:
            parts.append(spark.createDataFrame([(name, None)], "table_name string, row_count bigint"))
        else:
            parts.append(df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return row_counts(spark, root)


def _orphans(relation: str, child: DataFrame, parent: DataFrame) -> DataFrame:
    """child(key) rows whose key has no parent(key) row."""
    c = child.where(F.col("key").isNotNull())
    missing = c.join(parent.select("key").distinct(), "key", "left_anti")
    a = c.agg(F.count("*").alias("child_rows"))
    b = missing.agg(F.count("*").alias("orphan_rows"), F.count_distinct("key").alias("orphan_keys"))
    return a.crossJoin(b).select(F.lit(relation).alias("relation"), "child_rows", "orphan_rows", "orphan_keys")


def reference_checks(spark: SparkSession, root: str) -> DataFrame:
    def t(name: str, col: str) -> DataFrame:
        return read_table(spark, root, name).select(F.col(col).alias("key"))

    jobs = bronze_source(spark, root, "job_runs").select(F.col("job_id").alias("key"))
    billing_jobs = t("billing_usage", "usage_metadata.job_id")
    checks = [
        _orphans("vitals.patient_id in admissions.patient_id", t("vitals", "patient_id"), t("admissions", "patient_id")),
        _orphans("card_txns.account_id in account_snapshots.account_id", t("card_txns", "account_id"),
                 t("account_snapshots", "account_id")),
        _orphans("billing_usage.usage_metadata.job_id in job_runs.job_id", billing_jobs, jobs),
        _orphans("inspections.asset_id in telemetry.asset_id", t("inspections", "asset_id"), t("telemetry", "asset_id")),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def orphan_reference_check(spark: SparkSession, root: str) -> DataFrame:
    return reference_checks(spark, root)


def enforce_reference_checks(checks: DataFrame, max_orphan_rows: int, fail: bool = True) -> DataFrame:
    """Fail the run (or log a warning) when a relation has more orphan rows than allowed."""
    bad = checks.where(F.col("orphan_rows") > max_orphan_rows).collect()
    if bad:
        msg = "; ".join(f"{r['relation']}: {r['orphan_rows']} orphan rows" for r in bad)
        if fail:
            raise ValueError(f"referential checks failed: {msg}")
        log.warning("referential checks: %s", msg)
    return checks


def table_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Schema, name, folder, files and bytes of every table of Parquet files below ``root``.

    Tables directly under ``root``, as one file or a folder, are schema ``raw``;
    ``root/<schema>/<table>`` are the others.  Spark lists the files, so ``root``
    may be in any store it reads; only their names and lengths are looked at.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(root)
    base = root.removeprefix("file://").removeprefix("file:").rstrip("/")
    parts = F.split(F.substr("path", F.instr("path", base) + len(base) + 1), "/")
    top, second = parts[0], F.get(parts, F.lit(1))
    raw = top.endswith(".parquet") | second.startswith("part-")
    return files.select(
        F.when(raw, "raw").otherwise(top).alias("schema_name"),
        F.regexp_replace(F.when(raw, top).otherwise(second), r"\.parquet$", "").alias("table_name"),
        F.when(raw, top).otherwise(F.concat_ws("/", top, second)).alias("folder"), "length",
    ).groupBy("schema_name", "table_name", "folder").agg(F.count("*").alias("files"), F.sum("length").alias("size_bytes"))


def catalog_of(spark: SparkSession, root: str) -> DataFrame:
    """Tables per schema with their row count, from the Parquet footers, and their files and bytes."""
    sizes = table_sizes(spark, root)
    counts = [spark.read.parquet(f"{root.rstrip('/')}/{t.folder}").agg(F.count("*").alias("row_count")).select(F.lit(t.folder).alias("folder"), "row_count")
              for t in sizes.select("folder").collect()]  # one row per table
    return sizes.join(reduce(DataFrame.unionByName, counts), "folder").select(
        F.lit("files").alias("catalog"), "schema_name", "table_name", "row_count", "files", "size_bytes")


def catalog_overview(spark: SparkSession, root: str) -> DataFrame:
    return catalog_of(spark, root)
