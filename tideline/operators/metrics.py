"""Exact order statistics and binary-classifier metrics from value counts.

Both work on the distinct values of a score rather than on rows: rows are
first aggregated to (group, value, count) map-side, so the ordered pass that
needs one partition per group only sees distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float], group: str | None = None,
                      prefix: str = "p") -> DataFrame:
    """Percentiles with linear interpolation between order statistics.

    For probability p over n values the result is x[k] + (h - k)(x[k+1] - x[k])
    with h = (n - 1) p, k = floor(h) (0-based), the definition used by
    ``numpy.percentile`` and SQL ``percentile_cont``.  One output row per
    group (or a single row), columns ``{prefix}{int(100p)}``.
    """
    from tideline.operators.selection import running_counts

    keys = [group] if group else []
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_c"))
    # running counts by buckets of values: no task orders all distinct values of a group
    ranked = running_counts(counts, value, "_c", group).select(
        *keys, value, F.col("_below").alias("_lo"), (F.col("_below") + F.col("_c")).alias("_hi"), "_n")
    # value at 0-based rank r: the row with _lo <= r < _hi
    aggs = []
    for p in probs:
        h = (F.col("_n") - 1) * F.lit(float(p))
        k = F.floor(h)
        at_k = F.min(F.when((F.col("_lo") <= k) & (k < F.col("_hi")), F.col(value)))
        at_k1 = F.min(F.when((F.col("_lo") <= k + 1) & (k + 1 < F.col("_hi")), F.col(value)))
        frac = F.max(h - k)
        name = f"{prefix}{int(round(p * 100))}"
        aggs.append(F.struct(at_k.alias("a"), at_k1.alias("b"), frac.alias("f")).alias(name))
    out = ranked.groupBy(*keys).agg(*aggs)
    cols = []
    for p in probs:
        name = f"{prefix}{int(round(p * 100))}"
        a, b, f = F.col(f"{name}.a"), F.col(f"{name}.b"), F.col(f"{name}.f")
        cols.append(F.when(b.isNull(), a).otherwise(a + f * (b - a)).alias(name))
    return out.select(*keys, *cols)


def binary_curve(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Per distinct score t (descending): counts of positives/negatives with s >= t.

    Columns: t, pos, neg (at t), tp, fp (cumulative), P, N (totals).
    """
    from tideline.operators.selection import running_counts

    counts = scored.groupBy(F.col(score).alias("t")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    # s >= t counts are totals minus the counts strictly below t (running sums by buckets)
    r = running_counts(counts, "t", ["pos", "neg"])
    return r.select("t", "pos", "neg", (F.col("_n_pos") - F.col("_below_pos")).alias("tp"),
                    (F.col("_n_neg") - F.col("_below_neg")).alias("fp"),
                    F.col("_n_pos").alias("P"), F.col("_n_neg").alias("N"))


def binary_metrics(scored: DataFrame, score: str, label: str, beta: float = 2.0) -> DataFrame:
    """Average precision, ROC AUC (ties half) and the F-beta-optimal threshold.

    One row.  The threshold search skips thresholds flagging every row;
    ties in F-beta go to the larger threshold.  Null when a class is empty.
    """
    c = binary_curve(scored, score, label)
    # a class can be empty (small folds): divisions yield null instead of failing
    recall = F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double"))
    precision = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    c = c.select("*", recall.alias("_r"), precision.alias("_p"),
                 (F.col("tp") - F.col("pos")).alias("_pos_above"))
    # recall at the next higher threshold: the positives strictly above t
    c = c.withColumn("_r_prev", F.coalesce(F.try_divide((F.col("tp") - F.col("pos")).cast("double"),
                                                        F.col("P").cast("double")), F.lit(0.0)))
    b2 = beta * beta
    fbeta = F.when((F.col("_p") + F.col("_r")) > 0,
                   (1 + b2) * F.col("_p") * F.col("_r") / (b2 * F.col("_p") + F.col("_r"))).otherwise(0.0)
    c = c.withColumn("_f", fbeta)
    total = F.col("P") + F.col("N")
    eligible = (F.col("tp") + F.col("fp")) < total
    agg = c.agg(
        F.first("P").alias("positives"), F.first("N").alias("negatives"),
        F.sum((F.col("_r") - F.col("_r_prev")) * F.col("_p")).alias("_ap"),
        F.sum(F.col("neg") * (F.col("_pos_above") + 0.5 * F.col("pos"))).alias("_auc_num"),
        F.max_by(F.struct("t", "_f", "_p", "_r"), F.when(eligible, F.struct("_f", "t"))).alias("_best"))
    ok = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return agg.select(
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        F.when(ok, F.col("_ap")).alias("pr_auc"),
        F.when(ok, F.try_divide(F.col("_auc_num"), (F.col("positives") * F.col("negatives")).cast("double")))
        .alias("roc_auc"),
        F.when(ok, F.col("_best.t").cast("double")).alias("best_threshold"),
        F.when(ok, F.col("_best._f")).alias(f"best_f{int(beta)}"),
        F.when(ok, F.col("_best._p")).alias("precision"),
        F.when(ok, F.col("_best._r")).alias("recall"))
