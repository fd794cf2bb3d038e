"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least ``t`` lie within ``sqrt(2 - 2t)`` of each
other.  The vectors are projected on their leading principal axes and sorted by
the cells of a grid of that width.  The sorted sequence is cut into intervals
of equal size, each with the box its projections fill.  Every interval joins
the sequence recursively: a run of intervals whose common box is farther away
than the width cannot hold a link and is skipped whole, any other run is halved
until single intervals are left.  Two intervals are compared in one task, in
double precision, which returns the number of links of each vector and a few
links that connect those it found; pairs are never listed.

Equal vectors are merged before and counted, so a vector with many copies costs
as much as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.common import connected_components, settle
from tideline.sources.tables import read_table

MIN_COSINE = 0.95
AXES = 6  # leading principal axes of the grid
INTERVAL = 4096  # vectors compared at once with those of another interval
SAMPLE_VECTORS = 20_000  # vectors that the axes are fitted on, about
INTERVALS = "number long, ids binary, copies binary, vectors binary, low array<double>, high array<double>"


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows in double precision scaled to length 1."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def usable(vector) -> F.Column:
    """Whether a vector has a direction: neither null nor zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def principal_axes(distinct: DataFrame, n: int, width: int) -> np.ndarray:
    """Leading principal axes of a hashed sample, one per column."""
    step = max(1, n // SAMPLE_VECTORS)
    sample = distinct.where(F.pmod(F.xxhash64("vector"), F.lit(step)) == 0).select("vector").toPandas()["vector"]
    if not len(sample):
        return np.eye(width, min(AXES, width))
    units = unit_rows(np.stack(sample.tolist()))
    return np.linalg.eigh(np.cov(units.T, bias=True).reshape(width, width))[1][:, ::-1][:, :AXES].copy()


def cut_intervals(distinct: DataFrame, axes: np.ndarray, width: float) -> DataFrame:
    """Intervals of ``distinct`` (first_id, copies, vector) in grid order, with their boxes."""
    @F.pandas_udf("array<int>")
    def cells(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            yield pd.Series(list(np.floor(unit_rows(np.stack(vectors.tolist())) @ axes / width).astype(np.int32)) if len(vectors) else [])

    ordered = settle(distinct.withColumn("cells", cells("vector")).orderBy("cells", "first_id").select(
        "first_id", "copies", "vector", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))
    sizes = ordered.groupBy("part").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    place = F.col("before") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    placed = ordered.join(sizes.select("part", before.alias("before")), "part").withColumn("number", F.floor(place / INTERVAL))

    def gather(table: pa.Table) -> pa.Table:
        vectors = np.stack(table["vector"].to_pandas().tolist()).astype(np.float64)
        spots = unit_rows(vectors) @ axes
        row = {"number": table["number"][0].as_py(), "ids": table["first_id"].to_numpy().astype("<i8").tobytes(),
               "copies": table["copies"].to_numpy().astype("<i8").tobytes(), "vectors": vectors.tobytes(),
               "low": spots.min(axis=0).tolist(), "high": spots.max(axis=0).tolist()}
        return pa.Table.from_pylist([row], schema=pa.schema([
            ("number", pa.int64()), ("ids", pa.binary()), ("copies", pa.binary()), ("vectors", pa.binary()),
            ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))]))

    return placed.select("number", "first_id", "copies", "vector").groupBy("number").applyInArrow(gather, INTERVALS)


def near_intervals(i: int, first: int, last: int, low: np.ndarray, high: np.ndarray, width: float) -> list[int]:
    """Intervals in ``first:last`` that may hold a vector within ``width`` of interval ``i``."""
    gap = np.maximum(0, np.maximum(low[first:last].min(axis=0) - high[i], low[i] - high[first:last].max(axis=0)))
    if (gap * gap).sum() > width * width + 1e-9:
        return []
    if last - first == 1:
        return [first]
    middle = (first + last) // 2
    return near_intervals(i, first, middle, low, high, width) + near_intervals(i, middle, last, low, high, width)


def spanning_labels(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that links reach from every row and column; ``linked`` marks the linked pairs.

    Every row and column must have a link.
    """
    none = np.iinfo(np.int64).max
    while True:
        new_rows = np.minimum(rows, np.concatenate(
            [np.where(part, columns, none).min(axis=1) for part in np.array_split(linked, len(linked) // 512 + 1)]))
        new_columns = np.minimum(columns, np.min(
            [np.where(part, own[:, None], none).min(axis=0) for part, own in zip(
                np.array_split(linked, len(linked) // 512 + 1), np.array_split(new_rows, len(linked) // 512 + 1))], axis=0))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def compare_intervals(a: dict, b: dict, same: bool, min_cosine: float) -> pa.Table:
    """(id, links, reached) of the vectors of two intervals that link: how often, and to which component."""
    ids, copies, units = [], [], []
    for row in (a, b):
        ids.append(np.frombuffer(row["ids"], "<i8"))
        copies.append(np.frombuffer(row["copies"], "<i8"))
        units.append(unit_rows(np.frombuffer(row["vectors"], "<f8").reshape(len(ids[-1]), -1)))
    linked = np.concatenate([units[0][i:i + 512] @ units[1].T >= min_cosine for i in range(0, len(ids[0]), 512)])
    if same:
        np.fill_diagonal(linked, False)
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    if not len(rows):
        return pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "reached": pa.array([], pa.int64())})
    linked = linked[np.ix_(rows, columns)]
    reached = spanning_labels(linked, ids[0][rows], ids[1][columns])
    found = [(ids[0][rows], linked @ copies[1][columns], reached[0])]
    if not same:
        found.append((ids[1][columns], copies[0][rows] @ linked, reached[1]))
    return pa.table(dict(zip(("id", "links", "reached"), map(np.concatenate, zip(*found)))))


def vector_links(distinct: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(id, links, reached) rows of the linked vectors of ``distinct`` (first_id, copies, vector), several per id."""
    size = distinct.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = float(np.sqrt(max(0.0, 2 - 2 * min_cosine)))
    intervals = settle(cut_intervals(distinct, principal_axes(distinct, size["n"], size["width"] or 1), width))
    boxes = intervals.select("number", "low", "high").orderBy("number").collect()  # one row per INTERVAL vectors
    low, high = (np.array([r[k] for r in boxes]) for k in ("low", "high"))

    @F.pandas_udf("array<long>")
    def partners(numbers: pd.Series) -> pd.Series:
        return pd.Series([near_intervals(i, i, len(low), low, high, width) for i in numbers])

    met = intervals.select("number", "ids", "copies", "vectors", F.explode(partners("number")).alias("other"))
    pairs = met.select(F.col("number").alias("i"), F.col("other").alias("j"), "number", "ids", "copies", "vectors")
    wanted = met.where("number <> other").select(F.col("number").alias("i"), F.col("other").alias("j"))
    others = wanted.join(intervals, F.col("j") == F.col("number")).select("i", "j", "number", "ids", "copies", "vectors")

    def compare(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["number"])
        return compare_intervals(rows[0], rows[-1], len(rows) == 1, min_cosine)

    return pairs.unionByName(others).groupBy("i", "j").applyInArrow(compare, "id long, links long, reached long")


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows whose cosine is at least ``min_cosine``;
    ``component_id`` is the smallest vec_id that links reach.  Vectors without a
    direction (null, zero, or with a null or non-finite component) link with
    nothing, like rows without a vec_id.  Shorter vectors count as filled up
    with zeros.
    """
    good = F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    filled = F.concat("embedding", F.array_repeat(F.lit(0.0).cast("float"), F.lit(width) - F.size("embedding")))
    rows = vectors.select("vec_id", F.when(good, filled).alias("vector"))
    distinct = settle(rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    links = settle(vector_links(distinct, min_cosine))
    counts = links.groupBy(F.col("id").alias("first_id")).agg(F.sum("links").alias("links"))
    reached = connected_components(links.select(F.col("id").alias("a"), F.col("reached").alias("b")))
    known = (distinct.join(counts, "first_id", "left").join(reached.withColumnRenamed("id", "first_id"), "first_id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    found = rows.join(known, "vector", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                        F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding."""
    return near_vectors(read_table(spark, root, "embeddings", ["vec_id", "embedding"]))
