"""Repeated lines against comparing every line with all earlier ones."""

from __future__ import annotations

import random

from tideline.llm import lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def expected(rows):
    seen, out = [], []
    for doc_id, text in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            words = line.split()
            near = any(w == words or max(len(w), len(words)) >= lines.MIN_WORDS and abs(len(w) - len(words)) < 2 and distance(w, words) < 2
                       for w in seen)
            if words:
                seen.append(words)
            if not (words and near):
                kept.append(line)
        out.append((doc_id, "\n".join(kept)))
    return out


def test_equals_brute_force(documents):
    rng = random.Random(8)
    base = [[rng.choice("abcdefg") * 3 for _ in range(rng.choice([1, 3, 7, 8, 9, 20]))] for _ in range(25)]
    rows = []
    for i in range(60):
        text = []
        for _ in range(rng.randrange(1, 6)):
            words = list(rng.choice(base))
            for _ in range(rng.randrange(3)):
                at = rng.randrange(len(words) + 1)
                words[at:at + rng.randrange(2)] = [rng.choice("xyz")] * rng.randrange(2)
            text.append(" ".join(words))
        rows.append((i, "\n".join(text)))
    got = lines.drop_repeated_lines(documents([(i, t, "en", "a") for i, t in rows])).collect()
    assert sorted((r.doc_id, r.text) for r in got) == expected(rows)


def test_variants_meet_within_one_word():
    a = "one two three four".split()
    for b in ("one two four", "one two 3 four", "zero one two three four", "one two three four five", "two three four"):
        assert set(lines.line_variants(a)) & set(lines.line_variants(b.split()))
        assert lines.within_one_word(a, b.split())
    assert not set(lines.line_variants(a)) & set(lines.line_variants("one 2 3 four".split()))
    assert not lines.within_one_word(a, "one 2 3 four".split())


def test_odd_rows(odd_documents):
    rows = lines.drop_repeated_lines(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    got = sorted(((r.doc_id, r.lines, r.dropped) for r in rows), key=repr)
    assert (1, 1, 0) in got and (2, 1, 1) in got and (3, 0, 0) in got and (4, 1, 0) in got and (9, 1, 0) in got and (None, 1, 1) in got
    assert got.count((7, 1, 1)) == 2


def test_empty_table(documents):
    assert lines.drop_repeated_lines(documents([])).count() == 0
