"""Mixing of sources to target weights along a training curriculum.

Every source has a weight schedule: a straight line from its weight at the
start of training to its weight at the end.  The integral of the line is the
source's overall weight and sets its target, the number of words the mix takes
from it.  The documents of a source queue in hashed order, pass after pass; the
words queued before a document are its cumulative demand, and the schedule's
integral, inverted at that demand, is the document's training position between
0 and 1.  Ordering by position (a range sort) gives the training order.

Running sums are taken in two steps, first over hash ranges of a source and
then within a range, so a dominant source spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.common import WORD, settle, whole_row, without
from tideline.sources.tables import read_table

# Weight at the start and at the end of training, dealt to the sources in order and repeated: overall 1, 2 and 3.
CURRICULUM = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))
MAX_PASSES = 3
RANGE_BITS = 14  # a source's documents are summed in 2 ** RANGE_BITS hash ranges first
ADDED = ["size", "source_size", "target", "taken", "takes"]


def word_count(text) -> F.Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, curriculum: Sequence[tuple[float, float]] = CURRICULUM,
                   passes: int = MAX_PASSES) -> DataFrame:
    """One row per source of ``sizes`` (source, size): number, size, schedule and target.

    Sources are numbered in code point order, null last.  The words of all
    sources are shared by weight; a target stops at ``passes`` times the size
    of its source and the excess goes to the others by weight.  The level at
    which that settles is the largest, over the sources by rising limit per
    weight, of what is left for a source and its successors by their weight.
    """
    k = len(curriculum)
    nth = F.pmod(F.col("number") - 1, F.lit(k)) + 1
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    per = per.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    per = per.select("*", F.element_at(F.array(*[F.lit(float(a)) for a, _ in curriculum]), nth).alias("start"),
                     F.element_at(F.array(*[F.lit(float(b)) for _, b in curriculum]), nth).alias("end"))
    per = per.withColumn("weight", (F.col("start") + F.col("end")) / 2).withColumn("limit", F.col("source_size") * float(passes))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    everything = Window.partitionBy(F.lit(0))
    per = per.withColumn("level", (F.sum("source_size").over(everything) - before) / F.sum("weight").over(onwards))
    level = F.max("level").over(everything)
    return per.select("source", "number", "source_size", "start", "end",
                      F.least("limit", level * F.col("weight")).alias("target"))


def position(share, start, end) -> F.Column:
    """Training time at which a schedule from ``start`` to ``end`` has spent ``share`` of its integral."""
    rise, spent = end - start, share * (start + end) / 2
    root = F.sqrt(F.greatest(start * start + 2 * rise * spent, F.lit(0.0)))
    return F.coalesce(F.try_divide(2 * spent, start + root), F.lit(0.0))


def plan_mix(docs: DataFrame, curriculum: Sequence[tuple[float, float]] = CURRICULUM,
             passes: int = MAX_PASSES, whole: bool = False) -> DataFrame:
    """``docs`` (doc_id, source, size, ...) with source_size, target, taken and takes.

    ``takes`` lists the document's turns in the mix, at most one per pass:
    pass, words and position.  Where a target falls inside a document, that turn
    has only its leading words, so each source gives its target to the word; with
    ``whole`` the document is taken whole or not at all, whichever is nearer.
    Documents without words are never taken.  Rows that repeat queue one after
    the other like different documents.
    """
    docs = without(docs, [a for a in ADDED if a != "size"])
    sources = source_targets(docs.select("source", "size"), curriculum, passes).withColumnRenamed("source", "_source")
    hashed = F.xxhash64("doc_id", "size")
    rows = docs.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        *docs.columns, "number", "source_size", "start", "end", "target", hashed.alias("_hash"),
        F.shiftrightunsigned(hashed, 64 - RANGE_BITS).alias("_range"))
    ranges = rows.groupBy("number", "_range").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("number").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("number", "_range", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("number", "_range").orderBy("_hash", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = F.col("_before") + F.sum("size").over(within) - F.col("size")
    rows = rows.join(ranges, ["number", "_range"]).withColumn("_queued", queued)

    def turn(i: int) -> F.Column:
        demand = F.col("_queued") + i * F.col("source_size")
        left = F.floor("target") - demand
        words = F.when(2 * left >= F.col("size"), F.col("size")).otherwise(0) if whole else F.greatest(F.least(left, F.col("size")), F.lit(0))
        return F.struct(F.lit(i).alias("pass"), words.cast("long").alias("words"),
                        position(F.try_divide(demand, F.col("target")), F.col("start"), F.col("end")).alias("position"))

    takes = F.filter(F.array(*[turn(i) for i in range(passes)]), lambda t: t["words"] > 0)
    taken = F.aggregate("takes", F.lit(0).cast("long"), lambda n, t: n + t["words"])
    return rows.withColumn("takes", takes).select(*docs.columns, "source_size", "target", taken.alias("taken"), "takes")


def mix_documents(docs: DataFrame, curriculum: Sequence[tuple[float, float]] = CURRICULUM,
                  passes: int = MAX_PASSES) -> DataFrame:
    """The training mix of ``docs`` (doc_id, text, source, ...): its rows in training order, repeated once per turn.

    All documents are taken whole, so a source may miss its target by half a
    document.  Null and empty texts are never taken; repeated rows queue like
    different documents, and a null source is a source of its own.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), whole_row(docs))
    turns = plan_mix(sized, curriculum, passes, whole=True).select("doc_id", "_row", F.explode("takes.position").alias("position"))
    return turns.orderBy("position", "doc_id").select("_row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document, its source's target and its first training position, in training order."""
    docs = read_table(spark, root, "documents", ["doc_id", "source", "text"])
    sizes = settle(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    first = F.get("takes", F.lit(0))["position"]
    return plan_mix(sizes).select("doc_id", "size", "source_size", "target", "taken", first.alias("first_position")).orderBy(
        F.col("first_position").asc_nulls_last(), "doc_id")
