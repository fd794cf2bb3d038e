"""Exact duplicates against grouping by normalised text in plain Python."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import numpy as np

from tideline.llm import exact


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(i)
    out = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = min(known) if known else None
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=repr)


def result(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_marks_equal_brute_force_on_odd_rows(odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert result(exact.mark_duplicates(odd_documents)) == expected(rows)


def test_marks_equal_brute_force_on_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert result(exact.exact_duplicates(spark, sf001)) == expected(rows)


def test_empty_table(documents):
    assert exact.mark_duplicates(documents([])).count() == 0


def test_dropping_keeps_one_row_per_text_and_all_columns(odd_documents):
    from pyspark.sql import functions as F

    docs = odd_documents.withColumn("keep_id", F.lit("mine")).withColumn("digest", F.lit(1))
    kept = exact.drop_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted((r.doc_id for r in kept.collect()))
    assert ids == [1, 3, 5, 6, 7, 8, 9, 10, 11]


def test_hash_is_minimal_and_outsiders_never_match():
    words = np.frombuffer(os.urandom(32 * 5000), "<u8").reshape(-1, 4)
    widths, bits = exact.build_hash(words)
    assert sorted(exact.find_slots(words, widths, bits)) == list(range(5000))
    others = np.frombuffer(os.urandom(32 * 1000), "<u8").reshape(-1, 4)
    slots = exact.find_slots(others, widths, bits)
    assert slots.max() < 5000
