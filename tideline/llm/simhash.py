"""Near duplicates by SimHash fingerprints of word shingles.

Fingerprints are 64 bits long and link when they differ in few of them.  Two
fingerprints within ``bits`` differences, cut into ``blocks`` blocks, agree on
at least ``blocks - bits`` whole blocks, so every choice of that many blocks
becomes a join key and no close pair is missed.  Equal fingerprints are merged
first.  Keys held by few fingerprints are joined with themselves and verified
by Hamming distance.  Keys held by many (a text with thousands of edited
copies) go to tasks that walk the neighbourhood and return one link per
fingerprint instead of all pairs; very large ones are cut into chunks, and
every pair of chunks is a task of its own.
"""

from __future__ import annotations

from itertools import accumulate, combinations
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.common import connected_components, matching_once, settle, whole_row
from tideline.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
JOINED = 64  # fingerprints of a key up to which pairs are joined
CHUNK = 20_000  # fingerprints of a key that one task compares


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text; 0 without words.

    Words are runs without ASCII white space, A-Z in lower case.  A bit is set
    when it is set in more than half of the shingles' hashes, repeats included.
    """
    parts = text.encode().lower().split() if text else []
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = list(accumulate(len(p) + 1 for p in parts))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b - 1], SEED) for a, b in zip(starts, ends[words - 1:])] or [digest(joined, SEED)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.packbits(bits.sum(axis=0, dtype=np.int32) * 2 > len(hashes), bitorder="little")
    return int(ones.view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, *more: F.Column) -> DataFrame:
    """(doc_id, fingerprint) and the columns ``more`` of every row of ``docs`` (doc_id, text)."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.select("doc_id", of("text").alias("fingerprint"), *more)


def _block_count(n: int, bits: int) -> int:
    """Fewest blocks whose join keys are long enough that chance rarely puts two of ``n`` fingerprints together."""
    blocks = bits + 1
    while blocks < 10 and n > 2 ** (64 * (blocks - bits) / blocks):
        blocks += 1
    return blocks


def _block_masks(blocks: int, bits: int) -> list[int]:
    """For every choice of ``blocks - bits`` blocks, the bits they cover (signed)."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the graph that links values (uint64) within ``bits`` differing bits.

    Walks each component outwards.  A value leaves the open set once it is
    reached, so a dense group takes little more than one comparison per value.
    """
    links_a, links_b, open_ = [], [], values
    while len(open_):
        frontier, open_ = open_[:1], open_[1:]
        root = frontier[0]
        while len(frontier) and len(open_):
            now, frontier = frontier[:64], frontier[64:]
            close = (np.bitwise_count(now[:, None] ^ open_[None, :]) <= bits).any(axis=0)
            reached, open_ = open_[close], open_[~close]
            links_a.append(reached)
            links_b.append(np.full(len(reached), root))
            frontier = np.concatenate([frontier, reached])
    none = [np.zeros(0, np.uint64)]
    return np.concatenate(links_a or none), np.concatenate(links_b or none)


def fingerprint_links(distinct: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``bits`` bits; ``distinct`` holds each fingerprint once.

    The links span the same components as all close pairs do, but are not all
    of them.
    """
    masks = _block_masks(_block_count(distinct.count(), bits), bits)
    keys = distinct.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])).alias("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = settle(keys.join(sizes, "key"))

    few = shared.where(F.col("size") <= JOINED).select("key", "fingerprint")
    a, b = few.withColumnRenamed("fingerprint", "a"), few.withColumnRenamed("fingerprint", "b")
    pairs = a.join(b, "key").where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits))

    chunks = F.ceil(F.col("size") / CHUNK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), chunks).cast("int")
    many = (shared.where(F.col("size") > JOINED).withColumn("own", own)
            .select("key", "fingerprint", "own", F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
            .select("key", "fingerprint", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def walk(table: pa.Table) -> pa.Table:
        x, y = near_links(table["fingerprint"].to_numpy().astype(np.int64).view(np.uint64), bits)
        return pa.table({"a": x.view(np.int64), "b": y.view(np.int64)})

    walked = many.groupBy("key", "i", "j").applyInArrow(walk, "a long, b long")
    return pairs.select("a", "b").unionByName(walked)


def fingerprint_components(marked: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, component) for each fingerprint of ``marked``; a component is named by one of its fingerprints."""
    distinct = settle(marked.select("fingerprint").distinct())
    root = connected_components(fingerprint_links(distinct, bits)).withColumnRenamed("id", "fingerprint")
    return distinct.join(root, "fingerprint", "left").select("fingerprint", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links of close fingerprints
    reach, the document's own included.  Texts without words have fingerprint
    zero and link like any other.  Null doc_ids take part but name a component
    only when it has no other (then it is null).
    """
    marked = settle(fingerprints(docs, words))
    components = settle(fingerprint_components(marked, bits))
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).join(components, "fingerprint")
    names = firsts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = components.join(names, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """One row of each near-duplicate component of ``docs``, with all its columns.

    That is the row with the smallest doc_id; rows without one come last and
    ties go by the hash of the text.  Different texts under one doc_id are
    documents of their own, so each is judged by its own component.  Null texts
    and texts without words are alike, so one of them stays; repeated rows count once.
    """
    version = F.xxhash64("text").alias("_version")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), "_version")
    marked = settle(fingerprints(docs, words, version))
    firsts = marked.groupBy("fingerprint").agg(F.min(place).alias("first"))
    stay = firsts.join(fingerprint_components(marked, bits), "fingerprint").groupBy("component").agg(F.min("first").alias("first"))
    keys = ["unnamed", "id", "_version"]
    rows = docs.select(whole_row(docs), F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), version)
    return matching_once(rows, stay.select("first.*"), keys).select("_row.*")


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]))
