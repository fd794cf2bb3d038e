"""One row per key: first delivery, latest version, latest value.

All variants are grouped aggregates (the smallest or greatest struct of a
key's rows) rather than ``row_number`` windows: the aggregate runs a partial
step before the shuffle, so repeated deliveries collapse map-side and a hot key
is reduced to one buffer per task instead of being sorted whole in one task.
The struct is both order and payload, so each column is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_list(x) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def one_per_key(df: DataFrame, key: str | Sequence[str], order: str | Sequence[str],
                latest: bool = False) -> DataFrame:
    """Keep, per ``key``, the row with the smallest (or greatest) ``order`` tuple.

    The remaining columns are used as the final tie-break so the pick is
    deterministic even when two rows share the ordering value.
    """
    keys = _as_list(key)
    order_cols = _as_list(order)
    rest = order_cols + [c for c in df.columns if c not in keys + order_cols]
    pick = F.max if latest else F.min
    out = df.groupBy(*keys).agg(pick(F.struct(*rest)).alias("_row"))
    return out.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in df.columns])


def first_delivery(df: DataFrame, key: str | Sequence[str], ingested: str = "_ingested_at") -> DataFrame:
    """Earliest delivery per key (re-deliveries and copies count once)."""
    return one_per_key(df, key, ingested, latest=False)


def latest_version(df: DataFrame, key: str | Sequence[str], ingested: str = "_ingested_at") -> DataFrame:
    """Latest delivered version per key (amendments replace older rows)."""
    return one_per_key(df, key, ingested, latest=True)
