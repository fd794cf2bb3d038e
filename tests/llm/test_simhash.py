"""SimHash fingerprints and components against all pairs in plain Python."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from tideline.llm import simhash


def slow_fingerprint(text, words=4):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    parts = [p for p in lower.translate({i: 32 for i in range(9, 14)}).split(" ") if p]
    if not parts:
        return 0
    shingles = [" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_components(values, bits):
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= bits and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    return root


def check(spark, docs):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = sorted((tuple(r) for r in simhash.near_duplicates(docs).collect()), key=repr)
    values = [slow_fingerprint(t) for _, t in rows]
    root = slow_components(values, 4)
    first = {}
    for (i, _), r in zip(rows, root):
        if i is not None:
            first[r] = min(i, first.get(r, i))
    assert got == sorted(((i, f"{v:016x}", first.get(r)) for (i, _), v, r in zip(rows, values, root)), key=repr)


def test_odd_rows(spark, odd_documents):
    check(spark, odd_documents)


def test_edited_copies_form_one_component(spark, documents):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    rows = []
    for i in range(300):
        copy = list(words)
        copy[rng.randrange(400)] = f"edit{i}"
        rows.append((i, " ".join(copy), "en", "a"))
    rows += [(1000 + i, " ".join(rng.choices(words, k=50)), "en", "b") for i in range(100)]
    check(spark, documents(rows))


def test_empty_table(documents):
    assert simhash.near_duplicates(documents([])).count() == 0


def test_walk_in_chunks_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 50)
    rng = np.random.default_rng(3)
    base = int(rng.integers(2**62))
    values = {base}
    while len(values) < 300:
        values.add(base ^ sum(1 << int(b) for b in rng.choice(62, int(rng.integers(1, 6)), replace=False)))
    values = sorted(values)
    from tideline.llm.common import connected_components

    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {r.id: r.component for r in connected_components(simhash.fingerprint_links(df)).collect()}
    root = slow_components(values, 4)
    want = {}
    for v, r in zip(values, root):
        want.setdefault(r, []).append(v)
    assert {v: got.get(v, v) for v in values} == {v: min(g) for g in want.values() for v in g}


def test_one_of_each_group_stays(odd_documents):
    ids = sorted(r.doc_id or -1 for r in simhash.drop_near_duplicates(odd_documents).collect())
    assert ids.count(7) <= 1 and 1 in ids and 2 not in ids and 4 not in ids and 9 in ids and -1 not in ids


def test_texts_under_one_id_are_judged_apart(documents):
    """A copy under an id must not take another text with the same id along."""
    first, second = ("".join(f"{w}{i} " for i in range(60)) for w in ("red", "blue"))
    docs = documents([(1, first, "en", "a"), (2, first, "en", "a"), (2, second, "en", "a"), (3, second, "en", "b")])
    assert sorted((r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()) == [(1, first), (2, second)]
