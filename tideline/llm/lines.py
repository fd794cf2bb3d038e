"""Duplicate and near-duplicate lines by a deletion-neighbourhood join.

Two lines of words are near duplicates when one word added, removed or replaced
makes them equal.  Each line emits a hashed key for every variant it has within
that bound: the line less the word at each position, and the line itself with a
gap at each position.  Lines that share a key differ in at most the word at
that position, so the earliest line of a key is a near duplicate of all others
and no pairs are listed.  The word edit distance is verified before a line goes.

Lines are merged by content first.  Only lines that share their first or last
half with another one can have a near duplicate, so only those emit variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.common import SPACES, stored
from tideline.sources.tables import read_table

MIN_WORDS = 8  # shorter lines only count as repeated when they are equal
FACTOR = np.uint64(0x9E3779B97F4A7C15)
VARIANTS = "key long, rank long"


def line_words(line) -> F.Column:
    """Words of a line; a single empty one if it has none."""
    return F.split(F.regexp_replace(line, rf"^{SPACES}|{SPACES}$", ""), SPACES)


def half_keys(words: list[bytes]) -> list[int]:
    """Keys of the first and last half; lines that differ in length by one share a way to halve them."""
    n, digest = len(words), xxhash.xxh64_intdigest
    keys = {digest(b" ".join(words[:k]), 2 * k) for k in (n // 2, (n - 1) // 2)}
    return [*keys, *{digest(b" ".join(words[n - k:]), 2 * k + 1) for k in (n // 2, (n - 1) // 2)}]


def document_lines(docs: DataFrame) -> DataFrame:
    """Lines of ``docs`` (doc_id, text) that hold a word: place (doc_id, text hash, number), hash, words and keys of the halves."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts, numbers, sizes, hashes, halves = [], [], [], [], []
                for i, text in enumerate(part["text"].to_pylist()):
                    for number, line in enumerate(text.encode().split(b"\n")):
                        if words := line.split():
                            texts.append(i)
                            numbers.append(number)
                            sizes.append(len(words))
                            hashes.append(xxhash.xxh64_intdigest(b" ".join(words)))
                            halves.append(half_keys(words) if len(words) >= MIN_WORDS - 1 else [])
                counts = np.array([len(h) for h in halves], np.int64)
                keys = pa.array(np.array([k for h in halves for k in h], np.uint64).view(np.int64))
                rows = part.select(["doc_id", "version"]).take(pa.array(texts, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["version"], pa.array(numbers, pa.int32()), pa.array(sizes, pa.int32()),
                     pa.array(np.array(hashes, np.uint64).view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), keys)],
                    names=["doc_id", "version", "number", "size", "line", "halves"])

    lines = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(
        cut, "doc_id long, version long, number int, size int, line long, halves array<long>")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version", "number").alias("place")
    return lines.select(place, "line", "size", "halves")


def line_variants(words: list[str]) -> np.ndarray:
    """Keys of a line: without the word at each position, then with a gap at each position."""
    n = len(words)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, n)
    powers = np.full(n + 1, FACTOR)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    head = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers[:n], dtype=np.uint64)])
    tail = np.concatenate([np.cumsum((hashes * powers[:n][::-1])[::-1], dtype=np.uint64)[::-1], [np.uint64(0)]])
    # the tail counts its powers from the end of the line, so it does not depend on what stands before it
    at = np.arange(n + 1, dtype=np.uint64)
    keys = np.concatenate([head[:n] + (tail[1:] + at[:n]) * np.uint64(0xBF58476D1CE4E5B9), head + (tail + at) * np.uint64(0xBF58476D1CE4E5B9)])
    return ((keys ^ (keys >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)).view(np.int64)


def within_one_word(a: list[str], b: list[str]) -> bool:
    """Whether one word added, removed or replaced, or none, makes the lines equal."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    return longer[same + 1:] == shorter[same + (len(a) == len(b)):]


def lines_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``places`` (line, first) with the words found there in ``docs``."""
    wanted = places.groupBy("first.doc_id", "first.version").agg(F.collect_list(F.struct("first.number", "line", "first")).alias("wanted"))
    found = with_document(docs, wanted).where("wanted IS NOT NULL").select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
    line = F.regexp_replace(F.get("lines", "w.number"), rf"^{SPACES}|{SPACES}$", "")
    return found.select("w.line", "w.first", F.split(line, SPACES).alias("words"))


def with_document(docs: DataFrame, more: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with what ``more`` (doc_id, version, ...) says of it, if anything."""
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    more = more.withColumnRenamed("doc_id", "_doc").withColumnRenamed("version", "_version")
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version"))
    return rows.join(more, same, "left").drop("_doc", "_version")


def earlier_near_lines(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Lines of ``distinct`` (line, first, size, halves) that a near duplicate precedes: (line,)."""
    halves = distinct.where(F.col("size") >= MIN_WORDS - 1).select("line", F.explode("halves").alias("half"))
    common = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    shared = halves.join(common, "half").select("line").distinct()
    likely = lines_at(docs, distinct.select("line", "first").join(shared, "line", "left_semi")).dropDuplicates(["line"])
    # ranks follow the order of the lines and are all that the many variants have to carry
    likely = stored(likely.orderBy("first").select("line", "words", F.monotonically_increasing_id().alias("rank")))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                keys = [line_variants(words) for words in part["words"].to_pylist()]
                ranks = np.repeat(part["rank"].to_numpy(), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(ranks)], names=["key", "rank"])

    variants = likely.select("rank", "words").mapInArrow(emit, VARIANTS)
    earliest = variants.groupBy("key").agg(F.min("rank").alias("other"), F.max("rank").alias("last")).where("other < last").drop("last")
    pairs = variants.join(earliest, "key").where("rank <> other").select("rank", "other").distinct()
    met = pairs.join(likely, "rank").join(likely.select(F.col("rank").alias("other"), F.col("words").alias("other_words")), "other")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [within_one_word(a, b) and max(len(a), len(b)) >= MIN_WORDS
                    for a, b in zip(batch["words"].to_pylist(), batch["other_words"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["line"].filter(pa.array(good, pa.bool_()))], names=["line"])

    return met.select("line", "words", "other_words").mapInArrow(check, "line long").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Places of the lines of ``docs`` that an equal or near-equal line precedes: doc_id, version and numbers (from 0)."""
    lines = stored(document_lines(docs))
    distinct = stored(lines.groupBy("line").agg(F.min("place").alias("first"), F.first("size").alias("size"), F.first("halves").alias("halves")))
    late = stored(earlier_near_lines(docs, distinct)).withColumn("late", F.lit(True))
    firsts = distinct.select("line", "first").join(late, "line", "left")
    dropped = lines.select("place", "line").join(firsts, "line").where(F.col("late").isNotNull() | (F.col("place") > F.col("first")))
    return dropped.groupBy("place.doc_id", "place.version").agg(F.collect_set("place.number").alias("numbers"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, lines, dropped and text of every row of ``docs`` (doc_id, text), the text without repeated lines.

    Lines are compared word by word; the earliest by doc_id and position stays,
    documents without a doc_id come last.  Lines without words always stay.
    Repeated rows count as one document, so both keep the same lines.  A null
    text stays null with no lines.
    """
    joined = with_document(docs, repeated_lines(docs))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x, i: ~F.array_contains("numbers", i))
    return joined.select("doc_id", F.coalesce(F.size(lines), F.lit(0)).alias("lines"), F.coalesce(F.size("numbers"), F.lit(0)).alias("dropped"),
                         F.when(F.col("numbers").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document less the lines that earlier ones have."""
    return drop_repeated_lines(read_table(spark, root, "documents", ["doc_id", "text"]))
