"""Packing against direct tokenisation, document by document."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tideline.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(packing.default_tokenizer())


def check(rows, texts, tokenizer, padding):
    """Every id of every text in exactly one piece, sequences gapless and at most 4096 long."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for r in sorted(pieces.pop(doc_id), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    assert not pieces
    lengths = []
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        lengths.append(at)
    assert max(lengths) <= 4096
    assert sum(lengths) >= (1 - padding) * 4096 * (len(lengths) - 1)


def test_documents(spark, sf001, tokenizer):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    check(packing.packed_documents(spark, sf001).collect(), texts, tokenizer, 0.01)


def test_odd_texts(documents, tokenizer):
    texts = [None, "", " \n", "it's 1234 étÉ İ ΣΣ a b", "<|endoftext|> <|ENDOFTEXT|> x<|startoftext|>y",
             "a\x1eb \x1e c\x1e", "wort " * 9000, "x" * 30_000, "日本語 \U0001f600!!", "NUL\0 in text"]
    rows = packing.pack_documents(documents([(i, t, "en", "a") for i, t in enumerate(texts)]), packing.default_tokenizer()).collect()
    check(rows, dict(enumerate(texts)), tokenizer, 1)


def test_sequences_hold_the_ids(documents, tokenizer):
    texts = ["one two three", "four " * 5000, "five"]
    rows = packing.packed_sequences(documents([(i, t, "en", "a") for i, t in enumerate(texts)]), packing.default_tokenizer()).collect()
    whole = sorted(i for r in rows for i in r.ids)
    assert whole == sorted(i for t in texts for i in tokenizer.encode(t, add_special_tokens=False).ids + [2])
    assert max(len(r.ids) for r in rows) == 4096


def test_best_fit_takes_the_tightest_window():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 101, 2000)
    numbers, offsets = packing.best_fit(lengths, 100)
    room = []
    for i in np.argsort(-lengths, kind="stable"):
        fitting = [(r, k) for k, r in enumerate(room) if r >= lengths[i]]
        if lengths[i] < 100 and fitting:
            assert room[numbers[i]] == min(fitting)[0]
        else:
            assert numbers[i] == len(room)
            room.append(100)
        assert offsets[i] == 100 - room[numbers[i]]
        room[numbers[i]] -= lengths[i]


def test_empty_table(documents):
    assert packing.pack_documents(documents([]), packing.default_tokenizer()).count() == 0
