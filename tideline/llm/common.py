"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.session import ensure_checkpoint_dir, stored

# ASCII white space and runs of anything else, as Java regular expressions.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
NO_ID = -(2**63)  # stands for a null doc_id where keys are compared


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the session's shared checkpoint folder.

    Later reads survive lost executors and do not repeat the work.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def release_memory() -> None:
    """Give freed memory back to the system; for the end of tasks, as later stages run in the same Python workers."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def whole_row(df: DataFrame) -> F.Column:
    """All columns of ``df`` as one struct ``_row``, so that no name clashes with those an operator adds."""
    return F.struct(*[F.col(quoted(c)) for c in df.columns]).alias("_row")


def quoted(name: str) -> str:
    """A column name as a reference that may hold dots."""
    return "`" + name.replace("`", "``") + "`"


def row_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges (start, end) that cut rows of these sizes into parts of about ``limit``; a larger row is a part of its own.

    Tasks that widen texts into arrays work on one part at a time, so their
    memory does not follow the number of long texts in a batch.
    """
    parts = np.cumsum(sizes, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(parts, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def matching_once(rows: DataFrame, stay: DataFrame, keys: list[str]) -> DataFrame:
    """One of the ``rows`` for each combination of ``keys`` that ``stay`` has, without the keys.

    With the document's id among the keys, copies of one text spread over tasks.
    """
    return rows.join(stay, keys, "left_semi").dropDuplicates(keys).drop(*keys)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` less the columns an operator is about to add (compared without case)."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(quoted(c)) for c in df.columns if c.lower() not in taken])


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex of the undirected ``edges`` (a, b).

    ``component`` is the smallest vertex id of the component.  Alternates two
    steps until the edge set stops changing: every vertex hands its larger
    neighbours to its smallest one, then its smaller neighbours likewise.  The
    result is one star per component after a number of rounds that grows with
    the logarithm of its size, whatever its diameter.  Only grouped minima and
    joins are used, so a hub never sits in one buffer.
    """
    edges = settle(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        handed = large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = settle(handed.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct())
        before, state = state, _fingerprint(edges)
        if before == state:
            break
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Order-independent summary of an edge set, equal only for equal sets (up to hash collisions)."""
    h = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(h), F.sum(h.cast("decimal(38,0)"))).first())
