"""Divergence of sources against sums over every term, in whole numbers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from tideline.llm import divergence


def expected(docs):
    """(lang, source, part, item, value, rank) for (lang, source, text) rows."""
    found, having = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        found[lang or "", source or ""].update(terms)
        having[lang or ""].update(set(terms))
    rows = set()
    for lang in having:
        kept = [t for t, n in having[lang].items() if n >= 3]
        groups = {s: Counter({t: c[t] for t in kept if c[t]}) for (x, s), c in found.items() if x == lang}
        whole = sum(groups.values(), Counter())

        def shares(counts):
            total = counts.total() + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        def add(source, part, values, most):
            for rank, (value, item) in enumerate(sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most], 1):
                rows.add((lang, source, part, item, value, rank))

        of, of_all = {s: shares(c) for s, c in groups.items()}, shares(whole)
        for s, counts in groups.items():
            add(s, "pair", [(sum((of[s][t] - q[t]) ** 2 // q[t] for t in kept), o) for o, q in of.items() if o != s], None)
            more = [(of[s][t], of_all[t], t) for t in counts]
            add(s, "term", [((p - q) ** 2 // q, t) for p, q, t in more if p > q], 200)
    return rows


def test_odd_rows_equal_the_sums(documents):
    base = "The cat sat on the mat; the CAT ran. café 日本 "
    rows = [("en", "a", base * 3), ("en", "b", base + "dog dog"), ("en", "c", "dog the"), ("en", None, None), ("en", "", "dog"), ("en", "d", ""),
            ("en", "e", "12 34"), (None, "a", "x"), ("de", "a", "ein"), ("de", "b", "ein"), ("fr", "a", "un " * 50_000), ("fr", "b", "un deux"),
            ("fr", "b", "un deux"), ("fr", "a", "deux")]
    got = divergence.audit_sources(documents([(i, t, lang, s) for i, (lang, s, t) in enumerate(rows)])).collect()
    assert {tuple(r) for r in got} == expected(rows) and len(got) == len(expected(rows))


def test_documents(spark, sf001):
    docs = [(r.lang, r.source, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = divergence.source_divergence(spark, sf001).collect()
    assert {tuple(r) for r in got} == expected(docs)


def test_several_shards_give_the_same(documents, monkeypatch):
    rows = [(i, f"w{'abcdefgh'[i % 8]} common {'klmnop'[i % 6]}", "en", f"s{i % 5}") for i in range(60)]
    monkeypatch.setattr(divergence, "SHARD_POSTINGS", 7)
    got = divergence.audit_sources(documents(rows)).collect()
    assert {tuple(r) for r in got} == expected([(lang, s, t) for _, t, lang, s in rows])


def test_shares_of_very_large_counts(spark):
    row = spark.range(1).select(divergence.share(divergence.F.lit(9 * 10**12), divergence.F.lit(9 * 10**12 + 7))).first()
    assert row[0] == 1 + 10**9 * (9 * 10**12 + 1) // (9 * 10**12 + 7)


def test_empty_table(documents):
    assert divergence.audit_sources(documents([])).count() == 0
