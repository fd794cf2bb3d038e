"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from itertools import combinations

from tideline.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether exactly one letter inserted, deleted or replaced makes the words equal."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = sorted((a, b), key=len)
    return len(long_) == len(short) + 1 and any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


def expected_counts(docs):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            draw = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if draw % 199 == 0:
                run = run[:draw % len(run)] + run[draw % len(run) + 1:]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}


def all_pairs(counts):
    partners = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if near(a, b):
            partners[a].append(b)
            partners[b].append(a)
    return partners


def edited_words(counts):
    """The same as ``all_pairs`` for many words: every edit of every word is looked up."""
    letters = sorted({c for w in counts for c in w})
    partners = {}
    for w in counts:
        edits = {w[:i] + c + w[j:] for i in range(len(w) + 1) for j in (i, i + 1) for c in ["", *letters]}
        partners[w] = [e for e in edits if e != w and e in counts]
    return partners


def expected_groups(counts, partners_of=all_pairs):
    partners = partners_of(counts)
    forms = {}
    for w, n in counts.items():
        best = min(partners[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 5 * n else None
    rows = set()
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, n, len(partners[w]), counts.get(forms[w])))
    return rows


def test_variants_equal_all_pairs(spark):
    words = Counter()
    for stem, n in (("banana", 900), ("letters", 700), ("straße", 300), ("aaaaaa", 50)):
        words[stem] += n
        for i in range(len(stem)):
            words[stem[:i] + stem[i + 1:] + "q"[:i % 2]] += n // 6
            words[stem[:i] + "e" + stem[i:]] += n // 30
            words[stem[:i] + "z" + stem[i + 1:]] += 7 + i
            words[stem[i:] + stem[:i]] += 5  # anagrams are never near
    counts = {w: n for w, n in words.items() if n}
    got = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    want = expected_groups(counts)
    assert want == expected_groups(counts, edited_words)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(f and r != f for _, f, r, *_ in want)  # some chain has two steps


def test_counts_of_odd_texts(documents):
    texts = ["Banana BANANA banana", None, "", "ÉCOLES Écoles écoles x×y abĀcdefgh", "letters " * 4000, "letters-letters\nletters"]
    docs = [(i % 7 if i % 11 else None, t) for i, t in enumerate(texts * 9)]
    got = spelling.word_counts(documents([(i, t, "en", "a") for i, t in docs])).collect()
    assert dict(map(tuple, got)) == expected_counts(docs)


def test_documents(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = spelling.spelling_variants(spark, sf001).collect()
    assert {tuple(r) for r in got} == expected_groups(expected_counts(docs), edited_words)


def test_empty_table(documents):
    assert spelling.group_variants(spelling.word_counts(documents([]))).count() == 0
