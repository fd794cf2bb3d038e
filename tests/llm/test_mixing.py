"""Source targets and takes against a step-by-step allocation in plain Python."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest

from tideline.llm import mixing


def slow_targets(sizes, weights=(1, 2, 3), passes=3):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > passes * sizes[s]}
        if not full:
            target |= {s: weight[s] * unit for s in open_}
            break
        for s in full:
            target[s] = passes * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def check(rows, source_of, text_of):
    sizes = defaultdict(int)
    for r in rows:
        assert r.size == len(re.findall("[^\x20\x09-\x0d]+", text_of(r) or ""))
        assert 0 <= r.taken <= 3 * r.size
        sizes[source_of(r)] += r.size
    want, taken = slow_targets(sizes), defaultdict(int)
    for r in rows:
        assert r.source_size == sizes[source_of(r)]
        assert r.target == pytest.approx(want[source_of(r)])
        taken[source_of(r)] += r.taken
    for s, t in want.items():
        assert abs(taken[s] - t) <= 1


def test_documents(spark, sf001):
    docs = {r.doc_id: r for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    rows = mixing.source_mix(spark, sf001).collect()
    assert len(rows) == len(docs)
    check(rows, lambda r: docs[r.doc_id].source, lambda r: docs[r.doc_id].text)
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, mixing.source_mix(spark, sf001).collect()), key=repr)


def test_odd_rows(odd_documents):
    sized = odd_documents.withColumn("size", mixing.word_count(odd_documents.text))
    check(mixing.plan_mix(sized).collect(), lambda r: r.source, lambda r: r.text)


def test_mix_gives_whole_rows_in_training_order(odd_documents):
    mix = mixing.mix_documents(odd_documents)
    assert mix.columns == odd_documents.columns
    words = defaultdict(int)
    sizes, largest = defaultdict(int), defaultdict(int)
    rows = odd_documents.collect()
    for r in mix.collect():
        words[r.source] += len(re.findall("[^\x20\x09-\x0d]+", r.text))
        assert r in rows
    for r in rows:
        size = len(re.findall("[^\x20\x09-\x0d]+", r.text or ""))
        sizes[r.source] += size
        largest[r.source] = max(largest[r.source], size)
    for s, t in slow_targets(sizes).items():
        assert abs(words[s] - t) <= largest[s] / 2 + 1


def test_clashing_columns_come_back(odd_documents):
    names = ["start", "number", "target", "size", "takes", "a.b", "position"]
    docs = odd_documents.withColumns({n: odd_documents.doc_id for n in names})
    mix = mixing.mix_documents(docs)
    assert mix.columns == docs.columns
    assert all(r[n] == r.doc_id for r in mix.collect() for n in names)


def test_later_weights_give_later_positions(spark, documents):
    docs = documents([(i, "one two three", "en", "a" if i % 2 else "b") for i in range(2000)])
    sized = docs.withColumn("size", mixing.word_count(docs.text))
    rows = mixing.plan_mix(sized, curriculum=((2.0, 0.0), (0.0, 2.0))).collect()
    at = defaultdict(list)
    for r in rows:
        at[r.source] += [t.position for t in r.takes]
    assert all(0 <= p < 1.0001 for ps in at.values() for p in ps)
    assert sum(at["a"]) / len(at["a"]) == pytest.approx(1 / 3, abs=0.02)
    assert sum(at["b"]) / len(at["b"]) == pytest.approx(2 / 3, abs=0.02)


def test_empty_table(documents):
    assert mixing.mix_documents(documents([])).count() == 0
