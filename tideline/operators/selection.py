"""The k-th row of every group in a given order, without sorting whole groups.

Rows are counted in histogram buckets of their numeric order value per
group (a grouped count); running counts over the bucket table find the
bucket holding the k-th row, and only the rows of that one bucket are ranked.
A group holding a third of all rows therefore costs a grouped count plus a
sort of one narrow bucket, not a sort of the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1 << 16
VALUE_BUCKETS = 1 << 14  # per factor e between values


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where null keys match each other (null forms its own group)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for c in keys:
        term = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond).drop(*[f"_r_{c}" for c in keys])


def kth_by_group(df: DataFrame, groups: Sequence[str], value: str, order: Sequence[str], k: Column,
                 alias: str = "_kth") -> DataFrame:
    """Per group, the struct of ``order`` columns of the k-th row (1-based) by ``order``.

    ``value`` is a numeric column equal to the first ordering column (or a
    monotone image of it, e.g. epoch micros of a timestamp); rows with a null
    ``value`` are skipped.  ``k`` may use ``_n`` (the group's row count).
    Groups with k < 1 or k > n get no row.
    """
    g = list(groups)
    rows = df.where(F.col(value).isNotNull())
    stats = rows.groupBy(*g).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"), F.count("*").alias("_n"))
    stats = stats.withColumn("_k", k.cast("long")).where((F.col("_k") >= 1) & (F.col("_k") <= F.col("_n")))
    span = (F.col("_hi") - F.col("_lo")).cast("double")
    bucket = F.when(span > 0, F.least(F.floor((F.col(value) - F.col("_lo")) / span * BUCKETS),
                                      F.lit(BUCKETS - 1))).otherwise(F.lit(0))
    tagged = _join(rows, stats, g).withColumn("_b", bucket)
    counts = tagged.groupBy(*g, "_b", "_k").agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_c").over(w))
    target = (cum.where(F.col("_cum") >= F.col("_k")).groupBy(*g)
              .agg(F.min_by(F.struct("_b", (F.col("_cum") - F.col("_c")).alias("_before"), "_k"), F.col("_b")).alias("t"))
              .select(*g, F.col("t._b").alias("_b"), F.col("t._before").alias("_before"), F.col("t._k").alias("_k")))
    edge = _join(tagged.drop("_k"), target, [*g, "_b"])
    we = Window.partitionBy(*g).orderBy(*order)
    picked = edge.withColumn("_rn", F.row_number().over(we)).where(F.col("_rn") + F.col("_before") == F.col("_k"))
    return picked.select(*g, F.struct(*order).alias(alias))


def value_bucket(value: str) -> Column:
    """Number of the bucket a numeric value falls into; larger values never get a smaller number.

    Buckets are even near zero and widen with the value, so amounts of any
    magnitude spread over many of them.  NaN comes last, null stays null.
    """
    v = F.col(value).cast("double")
    return F.when(F.isnan(v), F.lit((1 << 63) - 1)).otherwise(F.floor(F.signum(v) * F.log1p(F.abs(v)) * VALUE_BUCKETS))


def running_counts(counts: DataFrame, value: str, count: str | Sequence[str], group: str | None = None) -> DataFrame:
    """Add ``_below`` (sum of ``count`` over smaller values of the same group) and ``_n`` (group total).

    With several count columns the outputs are ``_below_<col>`` and ``_n_<col>``.
    ``counts`` holds one row per (group, value).  Instead of ordering a whole
    group in one task, each bucket of values gets its own running sums and adds
    the totals of the buckets before it.  The bucket follows from the value
    alone, so a recomputed partition gives the same result.
    """
    cols = [count] if isinstance(count, str) else list(count)
    keys = [group] if group else []
    rows = counts.withColumn("_bucket", value_bucket(value))
    local = Window.partitionBy("_bucket", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    for c in cols:
        rows = rows.withColumn(f"_lb_{c}", F.coalesce(F.sum(c).over(local), F.lit(0)))
    totals = counts.groupBy(value_bucket(value).alias("_bucket"), *keys).agg(*[F.sum(c).alias(f"_pt_{c}") for c in cols])
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *keys,
                            *[F.coalesce(F.sum(f"_pt_{c}").over(earlier), F.lit(0)).alias(f"_off_{c}") for c in cols],
                            *[F.sum(f"_pt_{c}").over(Window.partitionBy(*keys)).alias(f"_n_{c}") for c in cols])
    out = _join(rows, offsets, ["_bucket", *keys])
    for c in cols:
        out = out.withColumn(f"_below_{c}", F.col(f"_off_{c}") + F.col(f"_lb_{c}")).drop(f"_off_{c}", f"_lb_{c}")
    out = out.drop("_bucket")
    if isinstance(count, str):
        out = out.withColumnRenamed(f"_below_{count}", "_below").withColumnRenamed(f"_n_{count}", "_n")
    return out
