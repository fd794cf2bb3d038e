"""Spelling variants of the words of a corpus, grouped under their common form.

Two words are near when one inserted, deleted or replaced letter makes them
equal.  The letters of a word are a binary vector: one dimension for each letter
and how often it has occurred so far.  Near words are at a Hamming distance of at
most two there.  The dimensions are dealt to ``PARTS`` parts; vectors that close
agree on all parts but two, so each emits one signature for every choice of two
parts to leave out, made of all other parts.  An equi-join on the signatures finds
every close pair of vectors, and each pair is verified.

Words with the same letters share a vector, so anagrams are joined once.  The
verified vectors say which letter one word has and the other lacks; words are then
matched without that letter, which lists near words only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.common import settle
from tideline.llm.terms import ASCII_LETTERS, counted_terms, text_parts, text_runs
from tideline.sources.tables import read_table

PARTS = 8  # of the letter vectors; a signature leaves out two
MIN_LETTERS = 6
MIN_COUNT = 5
FORM_RATIO = 5  # a form occurs at least so many times as often as its variant
SLIP_ONE_IN = 199  # words that get a typing slip, see ``slipped``
GAP = "\0"  # stands where a letter was taken out


def latin_letters(codes: np.ndarray) -> np.ndarray:
    """Bytes of a-z, A-Z and of U+00C0 to U+00FF, whose first byte is always C3."""
    lead = codes == 0xC3
    inside = ASCII_LETTERS[codes] | lead
    inside[1:] |= lead[:-1]
    return inside


def slipped(word: str, draw: int) -> str:
    """``word`` less the letter that ``draw`` falls on, as a hasty typist would leave it."""
    at = draw % len(word)
    return word[:at] + word[at + 1:]


def word_counts(docs: DataFrame, slip_one_in: int = SLIP_ONE_IN, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): how often each word of at least ``min_letters`` letters occurs in ``docs`` (doc_id, text).

    One in ``slip_one_in`` distinct words of a document, drawn by checksum of id and
    word, is counted without one of its letters, so every corpus holds variants
    whose form is known.  A null doc_id counts as empty, a null text has no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches):
            rows, words = text_runs(part["text"], latin_letters)
            long_ = pc.greater_equal(pc.utf8_length(words), min_letters)
            texts, terms, n, names = counted_terms(rows[long_.to_numpy(zero_copy_only=False)], words.filter(long_))
            seeds = [zlib.crc32(f"{'' if i is None else i}:".encode()) for i in part["doc_id"].to_pylist()]
            encoded = names.cast(pa.large_binary()).to_pylist()
            draws = np.fromiter((zlib.crc32(encoded[t], seeds[i]) for i, t in zip(texts.tolist(), terms.tolist())), np.int64, len(terms))
            slips = draws % slip_one_in == 0
            whole = np.bincount(terms[~slips], n[~slips], len(names)).astype(np.int64)
            changed = [slipped(encoded[t].decode(), d) for t, d in zip(terms[slips].tolist(), draws[slips].tolist())]
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([names.cast(pa.string()), pa.array(changed, pa.string())]),
                                              pa.array(np.concatenate([whole, n[slips]]))], names=["word", "n"])

    counts = docs.select("doc_id", "text").mapInArrow(count, "word string, n long").where("n > 0").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= min_count) & (F.length("word") >= min_letters))


def letter_vectors(words: DataFrame) -> DataFrame:
    """(letters, marks): the sorted letters of each distinct set of ``words`` and its dimensions, such as ``e2`` for a second e."""
    sets = words.select("letters").distinct().withColumn("sorted", F.split("letters", ""))
    mark = F.transform("sorted", lambda c, i: F.concat(c, (i - F.array_position("sorted", c) + 2).cast("string")))
    return sets.select("letters", mark.alias("marks"))


def close_vectors(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """Pairs of ``vectors`` at a Hamming distance of at most two: letters, other and the letter that only one of them has.

    ``extra`` is the letter that only the first has, ``missing`` the one that only
    the other has; null if there is none.
    """
    def of_part(p: int) -> F.Column:
        return F.aggregate(F.filter("hashes", lambda h: F.pmod(h, F.lit(parts)) == p), F.lit(0).cast("long"), lambda a, h: a.bitwiseXOR(h))

    hashed = vectors.select("letters", F.transform("marks", lambda m: F.xxhash64(m)).alias("hashes"))
    summed = hashed.select("letters", F.array(*map(of_part, range(parts))).alias("p"))

    def signature(left_out: tuple[int, ...]) -> F.Column:
        return F.xxhash64(F.lit(str(left_out)), *[F.col("p")[k] for k in range(parts) if k not in left_out])

    signed = summed.select("letters", F.explode(F.array(*[signature(c) for c in combinations(range(parts), 2)])).alias("signature"))
    met = signed.join(signed.withColumnRenamed("letters", "other"), "signature").where("letters < other").select("letters", "other").distinct()
    both = met.join(vectors, "letters").join(vectors.select(F.col("letters").alias("other"), F.col("marks").alias("other_marks")), "other")
    extra, missing = F.array_except("marks", "other_marks"), F.array_except("other_marks", "marks")
    return both.where((F.size(extra) <= 1) & (F.size(missing) <= 1)).select(
        "letters", "other", F.left(F.get(extra, F.lit(0)), F.lit(1)).alias("extra"), F.left(F.get(missing, F.lit(0)), F.lit(1)).alias("missing"))


def without_letter(word, letter, other_letter) -> F.Column:
    """Distinct ways to take ``letter`` out of ``word``, with a gap there if ``other_letter`` takes its place.

    A word that has no letter too many stays as it is.
    """
    gap = F.when(other_letter.isNotNull(), GAP).otherwise("")
    places = F.filter(F.sequence(F.lit(1), F.length(word)), lambda i: F.substring(word, i, F.lit(1)) == letter)
    cut = F.transform(places, lambda i: F.concat(F.left(word, i - 1), gap, F.substring(word, i + 1, F.length(word))))
    return F.when(letter.isNull(), F.array(word)).otherwise(F.array_distinct(cut))


def near_words(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """Pairs (word, near) of the distinct ``words`` (word, ...) that differ by one letter inserted, deleted or replaced, both ways round."""
    words = settle(words.select("word", F.array_join(F.sort_array(F.split("word", "")), "").alias("letters")))
    close = settle(close_vectors(settle(letter_vectors(words)), parts))
    extra, missing = F.col("extra"), F.col("missing")
    left = close.join(words, "letters").select("letters", "other", "word", F.explode(without_letter(F.col("word"), extra, missing)).alias("rest"))
    right = close.join(words.select(F.col("letters").alias("other"), F.col("word").alias("near")), "other").select(
        "letters", "other", "near", F.explode(without_letter(F.col("near"), missing, extra)).alias("rest"))
    pairs = settle(left.join(right, ["letters", "other", "rest"]).select("word", "near"))
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where the chain of forms that starts at each word ends.

    Every round doubles the steps behind a link, so the rounds grow with the
    logarithm of the longest chain.
    """
    links = settle(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = settle(links.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
        links = longer.select("word", "root")
        if not longer.where("moved").limit(1).count():
            return links


def group_variants(words: DataFrame, ratio: int = FORM_RATIO, parts: int = PARTS) -> DataFrame:
    """word, form, root, n, n_near and form_n for each of the distinct ``words`` (word, n).

    The form of a word is its most frequent near word (ties: the first in code
    point order) if that occurs at least ``ratio`` times as often.  The root is the
    last form reached by following forms from the word; a word without a form is
    its own root.
    """
    words = settle(words)
    near = near_words(words, parts).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    known = words.join(best, "word", "left")
    enough = -F.col("best.less") >= F.col("n") * ratio
    formed = settle(known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.near")).alias("form"),
                                 F.when(enough, -F.col("best.less")).alias("form_n")))
    roots = follow_forms(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Form and root of every word that occurs at least five times in the documents."""
    return group_variants(word_counts(read_table(spark, root, "documents", ["doc_id", "text"])))
