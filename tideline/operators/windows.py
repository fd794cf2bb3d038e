"""Trailing-window counts and gaps that stay parallel when one key dominates.

A plain ``count().over(partitionBy(key).orderBy(t).rangeBetween(-w, 0))``
sends every row of a key to one task.  Here rows are partitioned by (key,
time bucket) instead; each bucket also receives, as context rows that are not
emitted, (a) the rows of the previous bucket that can fall inside the
window and (b) the key's last row before the bucket, for the gap.  A key
holding a third of all rows is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trailing_count_and_gap(df: DataFrame, key: str, seconds: str, order: list[str], window: int,
                           count_col: str, gap_col: str, bucket: int = 86400) -> DataFrame:
    """Add ``count_col`` = rows of the same key with seconds in [s - window, s] and ``gap_col`` =
    seconds since the key's previous row in ``order`` (null for the first).

    ``seconds`` is a whole-second long column; ``window`` must not exceed ``bucket``.
    """
    if window > bucket:
        raise ValueError("window longer than bucket")
    own = df.withColumn("_bkt", F.floor(F.col(seconds) / bucket)).withColumn("_own", F.lit(True)) \
        .withColumn("_counted", F.lit(1))
    # rows near the end of a bucket are also context of the next bucket's window
    spill = (own.where(F.col(seconds) - F.col("_bkt") * bucket >= bucket - window)
             .withColumn("_bkt", F.col("_bkt") + 1).withColumn("_own", F.lit(False)))
    # the key's last row before each bucket, for the gap (not counted in the window)
    carried = list(dict.fromkeys(order + [seconds]))
    per_bucket = own.groupBy(key, "_bkt").agg(F.max_by(F.struct(*carried), F.struct(*order)).alias("_last"))
    prev = (per_bucket.withColumn("_prev", F.lag("_last").over(Window.partitionBy(key).orderBy("_bkt")))
            .where(F.col("_prev").isNotNull())
            .select(key, "_bkt", *[F.col("_prev")[c].alias(c) for c in carried]))
    prev = prev.withColumn("_own", F.lit(False)).withColumn("_counted", F.lit(0))
    cols = [key, "_bkt", "_own", "_counted"] + carried
    context = spill.select(*cols).unionByName(prev.select(*cols))
    rows = own.unionByName(context, allowMissingColumns=True)
    by_time = Window.partitionBy(key, "_bkt").orderBy(seconds).rangeBetween(-window, 0)
    by_order = Window.partitionBy(key, "_bkt").orderBy(*order)
    out = (rows.withColumn(count_col, F.sum("_counted").over(by_time))
           .withColumn(gap_col, F.col(seconds) - F.lag(seconds).over(by_order)))
    return out.where("_own").drop("_bkt", "_own", "_counted")


def symmetric_range_counts(df: DataFrame, key: str, value: str, ids: str, widths: list[int],
                           prefix: str) -> DataFrame:
    """(ids, {prefix}_{w}): rows of the same key with value in [v - w, v + w], itself included.

    Rows are partitioned by (key, bucket of width max(widths)); every row is
    also copied as context into the two neighbouring buckets, which hold
    everything a window of that width can reach.  A key with a third of all
    rows spreads over its buckets instead of one task.
    """
    width = max(widths)
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(
        ids, key, value, F.floor(F.col(value) / width).alias("_home"))
    copies = rows.select("*", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("_shift")).withColumn(
        "_bkt", F.col("_home") + F.col("_shift"))
    w = Window.partitionBy(key, "_bkt").orderBy(value)
    counted = copies.select(ids, "_shift", *[F.count("*").over(w.rangeBetween(-n, n)).alias(f"{prefix}_{n}")
                                             for n in widths])
    return counted.where(F.col("_shift") == 0).drop("_shift")
