"""Exact duplicates of texts, looked up in a minimal perfect hash index.

Documents that are already in the corpus (the history) are summarised as one
row per distinct text digest.  The digests are dealt into buckets of bounded
size by their own hash, and each bucket gets a minimal perfect hash: a few bit
arrays that send every digest of the bucket to a slot of its own.  A slot holds
the full 32-byte digest, the document that stays and the number of copies.
Arriving texts are grouped by digest first and then look up their slot; the
stored digest is compared in full, so a text outside the history never matches
by accident.  Such texts form groups of their own.

Work and memory follow the number of *distinct* texts, so a text with millions
of copies costs one lookup.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.common import NO_ID, SPACES, matching_once, settle, without
from tideline.sources.tables import read_table

BUCKET_DIGESTS = 20_000
GROUPS = "digest binary, keep_id long, copies long"
INDEX = "bucket long, levels binary, widths binary, digests binary, keep_ids binary, copies binary"


def text_digest(text) -> F.Column:
    """SHA-256 of the text with every run of ASCII white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " "), 256))


def digest_groups(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: smallest doc_id and number of copies."""
    return digests.groupBy("digest").agg(F.coalesce(F.min("doc_id"), F.lit(NO_ID)).alias("keep_id"),
                                         F.count("*").alias("copies"))


# ---------------------------------------------------------------- index of one bucket

def _words(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 4)


def _places(words: np.ndarray, level: int, width: int) -> np.ndarray:
    """Position of each digest in the bit array of a level."""
    mixed = words[:, 0] + np.uint64(level) * (words[:, 1] | np.uint64(1))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(width)).astype(np.int64)


def build_hash(words: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Widths of the levels and their concatenated bits, one set bit per digest.

    A digest that is alone at its position of a level owns that bit; the others
    move on to the next, smaller level.  The slot of a digest is the number of
    set bits before its own.
    """
    widths, levels, left = [], [], words
    while len(left):
        if len(widths) > 200:
            raise ValueError("digests repeat in a bucket")
        width = 2 * len(left)
        at = _places(left, len(widths), width)
        alone = np.bincount(at, minlength=width) == 1
        widths.append(width)
        levels.append(alone)
        left = left[~alone[at]]
    return widths, np.concatenate(levels) if levels else np.zeros(0, bool)


def find_slots(words: np.ndarray, widths: list[int], bits: np.ndarray) -> np.ndarray:
    """Slot of each digest; digests that were not indexed get any slot or -1."""
    ranks = np.cumsum(bits) - 1
    slots, open_, start = np.full(len(words), -1), np.arange(len(words)), 0
    for level, width in enumerate(widths):
        at = start + _places(words[open_], level, width)
        hit = bits[at]
        slots[open_[hit]] = ranks[at[hit]]
        open_, start = open_[~hit], start + width
    return slots


def _index_bucket(table: pa.Table) -> pa.Table:
    digests = table["digest"].to_pylist()
    words = _words(digests)
    widths, bits = build_hash(words)
    order = np.argsort(find_slots(words, widths, bits))
    row = {
        "bucket": table["bucket"][0].as_py(), "levels": np.packbits(bits).tobytes(),
        "widths": np.array(widths, "<i8").tobytes(), "digests": words[order].tobytes(),
        "keep_ids": table["keep_id"].to_numpy()[order].astype("<i8").tobytes(),
        "copies": table["copies"].to_numpy()[order].astype("<i8").tobytes(),
    }
    return pa.Table.from_pylist([row], schema=pa.schema(
        [("bucket", pa.int64())] + [(n, pa.binary()) for n in ("levels", "widths", "digests", "keep_ids", "copies")]))


def _look_up(index: pa.Table, arrivals: pa.Table) -> pa.Table:
    """Groups of one bucket: the indexed digests with their new copies, then the digests seen first now."""
    new_digests = arrivals["digest"].to_pylist()
    new_ids, new_copies = arrivals["keep_id"].to_numpy(), arrivals["copies"].to_numpy()
    if not index.num_rows:
        return pa.table({"digest": pa.array(new_digests, pa.binary()), "keep_id": new_ids, "copies": new_copies})
    row = index.to_pylist()[0]
    widths = np.frombuffer(row["widths"], "<i8").tolist()
    bits = np.unpackbits(np.frombuffer(row["levels"], np.uint8), count=sum(widths)).astype(bool)
    stored = np.frombuffer(row["digests"], "<u8").reshape(-1, 4)
    keep_ids, copies = np.frombuffer(row["keep_ids"], "<i8"), np.frombuffer(row["copies"], "<i8").copy()
    words = _words(new_digests)
    slots = find_slots(words, widths, bits)
    member = (slots >= 0) & (stored[slots] == words).all(axis=1)
    copies[slots[member]] += new_copies[member]
    raw = stored.tobytes()
    old_digests = [raw[i:i + 32] for i in range(0, len(raw), 32)]
    first = np.flatnonzero(~member)
    return pa.table({"digest": pa.array(old_digests + [new_digests[i] for i in first], pa.binary()),
                     "keep_id": np.concatenate([keep_ids, new_ids[first]]),
                     "copies": np.concatenate([copies, new_copies[first]])})


# ---------------------------------------------------------------- operator

def build_index(history: DataFrame, buckets: int) -> DataFrame:
    """Index of the history's digest groups, one row per bucket of about ``BUCKET_DIGESTS`` digests."""
    dealt = history.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))
    return dealt.groupBy("bucket").applyInArrow(_index_bucket, INDEX)


def merge_arrivals(index: DataFrame, arrivals: DataFrame, buckets: int) -> DataFrame:
    """Digest groups of history and arrivals together; the history's document stays in shared groups."""
    dealt = arrivals.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))
    return index.groupBy("bucket").cogroup(dealt.groupBy("bucket")).applyInArrow(_look_up, GROUPS)


def duplicate_groups(digests: DataFrame) -> DataFrame:
    """Digest groups of a whole table (doc_id, digest): (digest, keep_id, copies).

    The documents up to the mean id are taken as the history and indexed; the
    rest arrive and are looked up.  As history ids are the smaller ones, the
    smallest doc_id of equal texts stays.
    """
    size = digests.agg(F.count("*").alias("n"), F.avg("doc_id").alias("middle")).first()
    buckets = max(1, -(-size["n"] // BUCKET_DIGESTS))
    middle = F.lit(size["middle"]).cast("double")
    old = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    index = build_index(digest_groups(digests.where(old)), buckets)
    groups = merge_arrivals(index, digest_groups(digests.where(~old)), buckets)
    return groups.withColumn("keep_id", F.when(F.col("keep_id") != NO_ID, F.col("keep_id")))


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every row of ``docs`` (doc_id, text).

    Null texts count as empty.  A null doc_id never stays over a known one; a
    group without any known doc_id has a null ``keep_id`` and all its rows are
    kept here.  Repeated rows of the document that stays are all marked kept;
    ``drop_duplicates`` returns one of them.
    """
    digests = settle(docs.select("doc_id", text_digest(F.col("text")).alias("digest")))
    groups = duplicate_groups(digests)
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one per distinct text, with all their columns."""
    known = F.coalesce("doc_id", F.lit(NO_ID))
    rows = without(docs, ["_digest", "_id"]).withColumn("_digest", text_digest(F.col("text"))).withColumn("_id", known)
    digests = settle(rows.select("doc_id", F.col("_digest").alias("digest")))
    stay = duplicate_groups(digests).select(F.col("digest").alias("_digest"), F.coalesce("keep_id", F.lit(NO_ID)).alias("_id"))
    return matching_once(rows, stay, ["_id", "_digest"])


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate marks of every document."""
    return mark_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]))
