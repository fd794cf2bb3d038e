"""Table sinks: DDL from schemas, overwrite/append writers, snapshot appends, JDBC.

Silver tables are replaced on every run, KPI tables keep their history, and
snapshot tables are partitioned by snapshot id so a retried run replaces its
own snapshot instead of duplicating it.  Merged tables keep one row per key
and write every merge as a version of its own.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.operators import latest_version


def create_table_ddl(table: str, schema: T.StructType, comment: str | None = None,
                     partitioned_by: list[str] | None = None) -> str:
    """``CREATE TABLE IF NOT EXISTS`` text for a Parquet table with the given schema."""
    parts = [f"CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}) USING parquet"]
    if partitioned_by:
        parts.append(f"PARTITIONED BY ({', '.join(partitioned_by)})")
    if comment:
        escaped = comment.replace("'", "\\'")
        parts.append(f"COMMENT '{escaped}'")
    return " ".join(parts)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a silver or gold table (schema changes allowed)."""
    df.write.mode("overwrite").option("overwriteSchema", "true").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a history-keeping table (KPI snapshots)."""
    df.write.mode("append").parquet(path)


def append_snapshot(df: DataFrame, path: str, snapshot_id: str) -> None:
    """Write rows stamped with ``snapshot_id``; rewriting the same id replaces only that snapshot."""
    (df.withColumn("snapshot_id", F.lit(snapshot_id)).withColumn("snapshot_ts", F.current_timestamp())
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_id").parquet(path))


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def merge_table(updates: DataFrame, path: str, key: str, order: str = "_ingested_at") -> DataFrame:
    """Merge ``updates`` into the table at ``path`` and return it: per ``key`` the row with the greatest ``order``.

    The merged table goes to a folder ``version=<n>`` of its own, and the one
    before stays, so a merge that fails changes nothing and readers are not
    disturbed.  Merging the same rows again gives the same table.
    """
    before = stored_table(updates.sparkSession, path)
    newest = before.agg(F.max("version")).first()[0] if before is not None else None
    if newest is not None:
        updates = updates.unionByName(before.where(F.col("version") == newest).drop("version"))
    target = f"{path}/version={max((newest or 0) + 1, time.time_ns() // 1000)}"
    latest_version(updates, key, order).write.parquet(target)
    return updates.sparkSession.read.parquet(target)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append",
               batch_size: int = 1000) -> None:
    """Write a result table to a relational database (one connection per partition, batched inserts)."""
    props = dict(properties)
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url=url, table=table, mode=mode, properties=props)
