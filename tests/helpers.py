"""Comparison helpers: Spark result against DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import numbers
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con.execute(sql).df()


def _norm_frame(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if str(out[c].dtype).startswith("datetime64"):
            s = pd.to_datetime(out[c])
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert(None)
            out[c] = s
    return out


def _same(x, y, tol: float) -> bool:
    x_na = x is None or (not isinstance(x, (list, dict, tuple)) and pd.isna(x))
    y_na = y is None or (not isinstance(y, (list, dict, tuple)) and pd.isna(y))
    if x_na or y_na:
        return x_na and y_na
    if hasattr(x, "isoformat") and hasattr(y, "isoformat"):
        return pd.Timestamp(x) == pd.Timestamp(y)
    if isinstance(x, numbers.Number) and isinstance(y, numbers.Number) and not isinstance(x, (bool, np.bool_)):
        return math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol)
    return str(x) == str(y)


def assert_frames_match(spark_pdf: pd.DataFrame, oracle_pdf: pd.DataFrame, tol: float = 1.5e-4) -> None:
    """Same columns, same row count, and equal rows after sorting by all columns.

    The tolerance admits one unit in the last rounded place: Spark rounds the
    decimal text of a double half-up, DuckDB the binary value.
    """
    cols = list(spark_pdf.columns)
    assert list(oracle_pdf.columns) == cols
    assert len(spark_pdf) == len(oracle_pdf)
    a = _norm_frame(spark_pdf).sort_values(cols, na_position="first").reset_index(drop=True)
    b = _norm_frame(oracle_pdf).sort_values(cols, na_position="first").reset_index(drop=True)
    bad = []
    for c in cols:
        for i in range(len(a)):
            if not _same(a[c][i], b[c][i], tol):
                bad.append((c, i, a[c][i], b[c][i]))
    assert not bad, bad[:10]
