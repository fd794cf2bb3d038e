"""Readers for the raw input tables (one Parquet file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` or ``name/``."""
    file_path = os.path.join(root, f"{name}.parquet")
    if os.path.exists(file_path) or "://" in root:
        return file_path
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a raw table; ``columns`` narrows the scan so Parquet prunes the rest.

    A local session without a checkpoint folder gets one here, because several
    jobs cut lineage with ``DataFrame.checkpoint``; on a cluster the folder
    comes from ``spark.checkpoint.dir``.
    """
    if spark.sparkContext.master.startswith("local") and not spark.sparkContext.getCheckpointDir():
        from tideline.session import ensure_checkpoint_dir

        ensure_checkpoint_dir(spark)
    df = spark.read.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


def try_read_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Read a table, or return None when it is missing or unreadable."""
    try:
        return spark.read.parquet(table_path(root, name))
    except Exception:  # missing path, unreadable footer
        return None
