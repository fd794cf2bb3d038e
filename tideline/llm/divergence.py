"""Audit of how far the sources of a language diverge in the terms they use.

Every source gives each kept term of its language a share of a billion, smoothed
so that terms it lacks get a small one.  For every two sources the audit sums over
all terms the squared difference of the shares by the other's share, and it lists
the terms that a source uses more than its language does.

The sums never list pairs of postings.  Terms are kept in a term-major index: for
each term the sources that have it, with their shares.  A source scatters its terms
through the index into one dense accumulator with a place per other source, a row
of a sparse product at a time.  What it scatters is the difference to the baseline
in which each source's terms meet only the smoothed share of the other; that
baseline follows from how many terms have which share, and is added at the end.

All arithmetic is on whole numbers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.common import release_memory, settle, stored
from tideline.llm.terms import ASCII_LETTERS, counted_terms, text_parts, text_runs
from tideline.sources.tables import read_table

MIN_DOCUMENTS = 3  # a term counts in a language from so many of its documents on
LISTED_TERMS = 200
MERGED_COUNTS = 1_500_000  # counts that a task adds up before it passes them on
COUNTS = ["group", "term", "n", "docs"]
SHARD_POSTINGS = 200_000  # postings that one task multiplies, about


def term_letters(codes: np.ndarray) -> np.ndarray:
    """Bytes of a-z, A-Z and of everything beyond ASCII."""
    return ASCII_LETTERS[codes] | (codes >= 0x80)


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term in a source and the documents that have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, waiting, size = {}, [], 0  # sources by number; counts not yet passed on

        def merged() -> pa.Table:
            return pa.concat_tables(waiting).group_by(["group", "term"]).aggregate([("n", "sum"), ("docs", "sum")]).rename_columns(COUNTS)

        def named(table: pa.Table) -> list[pa.RecordBatch]:
            names = [pa.array([k[i] for k in numbers], pa.string()).take(table["group"].combine_chunks()) for i in (0, 1)]
            columns = [*names, table["term"].cast(pa.string()), table["n"], table["docs"]]
            return pa.table(columns, names=["lang", "source", *COUNTS[1:]]).to_batches(max_chunksize=50_000)

        for part in text_parts(batches):
            texts, terms, n, names = counted_terms(*text_runs(part["text"], term_letters))
            groups = zip(part["lang"].to_pylist(), part["source"].to_pylist())
            group = np.array([numbers.setdefault(g, len(numbers)) for g in groups], np.int64)
            width = max(len(names), 1)
            keys, at = np.unique(group[texts] * width + terms, return_inverse=True)
            waiting.append(pa.table([keys // width, names.take(pa.array(keys % width)), np.bincount(at, n, len(keys)).astype(np.int64),
                                     np.bincount(at, minlength=len(keys))], names=COUNTS))
            size += len(keys)
            if size > MERGED_COUNTS:
                waiting = [merged()]
                size = waiting[0].num_rows
                if size > MERGED_COUNTS // 2:
                    yield from named(waiting.pop())
                    size = 0
        if waiting:
            yield from named(merged())
        release_memory()

    found = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n, total) -> F.Column:
    """1 + floor(10^9 (n + 1) / total), by long division in thousands, so that it stays exact for counts up to 10^15."""
    found, rest = F.lit(0).cast("long"), n + 1
    for _ in range(3):
        found = found * 1000 + F.call_function("div", rest * 1000, total)
        rest = rest * 1000 % total
    return found + 1


def distance(p, q) -> F.Column:
    """floor((p - q)^2 / q)."""
    return F.call_function("div", (p - q) * (p - q), q)


def int_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def scatter_sources(index: pa.Table) -> pa.Table:
    """(lang, source, peer, value) sums over the terms of ``index`` that both sources have.

    ``index`` holds postings (lang, term, source, share, lacking) of one language,
    ``lacking`` being the source's share of terms that it lacks.
    """
    index = index.append_column("code", index["term"].combine_chunks().dictionary_encode().indices).sort_by("code")
    code, source, share_, lacking = (index[c].to_numpy() for c in ("code", "source", "share", "lacking"))
    ends = np.searchsorted(code, code, "right")
    sizes = ends - np.searchsorted(code, code, "left")
    by_source = np.argsort(source, kind="stable")
    sources, firsts = np.unique(source[by_source], return_index=True)
    rows = []
    for one, mine in zip(sources.tolist(), np.split(by_source, firsts[1:])):
        width = sizes[mine]
        at = np.repeat(ends[mine] - np.cumsum(width), width) + np.arange(width.sum())  # postings of all its terms
        mine = np.repeat(mine, width)
        value = (int_distance(share_[mine], share_[at]) - int_distance(share_[mine], lacking[at])
                 - int_distance(lacking[mine], share_[at]) + int_distance(lacking[mine], lacking[at]))
        sums = np.zeros(sources[-1] + 1, np.int64)
        np.add.at(sums, source[at], value)
        sums[one] = 0
        met = np.flatnonzero(sums)
        rows.append((np.full(len(met), one), met, sums[met]))
    source, peer, value = map(np.concatenate, zip(*rows))
    return pa.table({"lang": pa.array([index["lang"][0].as_py()] * len(source), pa.string()), "source": source, "peer": peer, "value": value})


def source_groups(docs: DataFrame, postings: DataFrame, terms: DataFrame) -> DataFrame:
    """(lang, source, number, total, lang_total, kept, used, lacking) of every source, numbered from 0 within its language.

    The totals are what shares are divided by, ``kept`` is the number of the language's
    terms, ``used`` how many of them the source has, ``lacking`` its share of the others.
    """
    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"), (F.sum("all") + F.count("*")).alias("lang_total"))
    words = postings.groupBy("lang", "source").agg(F.sum("n").alias("words"), F.count("*").alias("used"))
    groups = docs.select("lang", "source").distinct().join(kept, "lang", "left").join(words, ["lang", "source"], "left").fillna(0, ["kept", "words", "used"])
    number = (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("long")
    total = F.col("words") + F.col("kept")
    return groups.select("lang", "source", number.alias("number"), total.alias("total"), "lang_total", "kept", "used",
                         F.when(total > 0, share(F.lit(0), total)).alias("lacking"))


def peer_distances(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the distance of each source from each other source of its language.

    ``postings`` (lang, term, number, share, lacking) holds the terms that each source has.
    """
    shards = max(1, -(-postings.count() // SHARD_POSTINGS))
    index = postings.select("lang", "term", F.col("number").alias("source"), "share", "lacking",
                            F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"))
    both = index.groupBy("lang", "shard").applyInArrow(lambda t: scatter_sources(t.drop_columns(["shard"])),
                                                       "lang string, source long, peer long, value long")
    # terms that one source has meet the smoothed share of the other: equal shares are taken together
    common = postings.groupBy("lang", "number", "share").agg(F.count("*").alias("times"))
    peers = groups.select("lang", F.col("number").alias("peer"), F.col("lacking").alias("peer_lacking"))
    met = common.join(peers, "lang").where("number <> peer")
    mine = met.select("lang", F.col("number").alias("source"), "peer", (F.col("times") * distance(F.col("share"), F.col("peer_lacking"))).alias("value"))
    theirs = met.select("lang", F.col("peer").alias("source"), F.col("number").alias("peer"),
                        (F.col("times") * distance(F.col("peer_lacking"), F.col("share"))).alias("value"))
    summed = both.unionByName(mine).unionByName(theirs).groupBy("lang", F.col("source").alias("number"), "peer").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("number").alias("peer"), F.col("source").alias("item"), F.col("lacking").alias("peer_lacking"), F.col("used").alias("peer_used"))
    pairs = groups.join(others, "lang").where("number <> peer").join(summed, ["lang", "number", "peer"], "left")
    neither = (F.col("kept") - F.col("used") - F.col("peer_used")) * distance(F.col("lacking"), F.col("peer_lacking"))
    return pairs.select("lang", "source", "item", (F.coalesce("value", F.lit(0)) + F.coalesce(neither, F.lit(0))).alias("value"))


def ranked(rows: DataFrame, part: str) -> DataFrame:
    """``rows`` (lang, source, item, value) as ``part`` of the audit, ranked by value within each source."""
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, listed: int = LISTED_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank for ``docs`` (lang, source, text).

    Part ``pair`` has every other source of the language by its distance, part
    ``term`` the ``listed`` terms that the source uses more than its language,
    furthest first.  Nulls count as empty, also as the name of a language or a
    source; a source without terms is compared all the same, and a language
    without kept terms has only distances of 0.  Repeated rows count as documents
    of their own.
    """
    docs = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
    # the term-major index: a row per kept term with the sources that have it
    by_term = term_counts(docs).groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("all"), F.collect_list(F.struct("source", "n")).alias("having"))
    terms = stored(by_term.where(F.col("docs") >= min_documents).drop("docs"))
    kept = terms.select("lang", "term", "all", F.inline("having"))
    groups = settle(source_groups(docs, kept, terms))
    postings = stored(kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "number", "lacking", share(F.col("n"), F.col("total")).alias("share"),
        share(F.col("all"), F.col("lang_total")).alias("lang_share")))
    more = postings.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), distance(F.col("share"), F.col("lang_share")).alias("value"))
    return ranked(peer_distances(postings, groups), "pair").unionByName(ranked(more, "term").where(F.col("rank") <= listed))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of each language of the documents, and the terms that set a source apart."""
    return audit_sources(read_table(spark, root, "documents", ["lang", "source", "text"]))
