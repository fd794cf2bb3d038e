"""Order statistics and distribution helpers that scale with skewed keys.

Exact medians and ranks are computed from value counts instead of buffering
every value of a group: rows are first aggregated to (key, value, count) with
a map-side partial aggregate, then a running count over the distinct values
picks the answer.  A hot key therefore costs one streaming pass over its
distinct values, never a whole group held in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _as_list(x) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def lower_median(df: DataFrame, keys: str | Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """Per key, the lower median of the non-null values (the ceil(n/2)-th smallest).

    Found by histogram selection (``kth_by_group``): a key holding a large
    share of the rows costs a grouped count and the sort of one narrow bucket.
    """
    from tideline.operators.selection import kth_by_group

    keys = _as_list(keys)
    alias = alias or f"{value}_median"
    kth = kth_by_group(df.select(*keys, value), keys, value, [value], F.ceil(F.col("_n") / 2))
    return kth.select(*keys, F.col("_kth")[value].alias(alias))


def percent_rank_avg(df: DataFrame, value: str, alias: str) -> DataFrame:
    """pandas-style ``rank(pct=True)`` (average ties) of ``value`` over all rows.

    Computed on the distinct values with their counts; the running counts come
    from buckets of values (``running_counts``), so no single task orders all
    distinct values.
    """
    from tideline.operators.selection import running_counts

    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("_c"))
    ranked = running_counts(counts, value, "_c")
    avg_rank = (F.col("_below") + (F.col("_c") + 1) / 2.0) / F.col("_n")
    return df.join(ranked.select(value, avg_rank.alias(alias)), value, "left")
