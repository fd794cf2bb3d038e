"""Runs of letters against a regular expression, in texts that are split in several parts."""

from __future__ import annotations

import re

import pyarrow as pa

from tideline.llm import terms
from tideline.llm.divergence import term_letters
from tideline.llm.spelling import latin_letters
from tideline.llm.token_files import ByteTokenizer, default_byte_tokenizer

TEXTS = [None, "", "Ab cd-EF", "é×Ünder 日本", "x", " lead", "trail ", "ab", "cd"] * 40


def found(monkeypatch, member):
    monkeypatch.setattr(terms, "BYTES_AT_ONCE", 50)
    batch = pa.RecordBatch.from_pydict({"text": pa.array(TEXTS, pa.string()), "number": list(range(len(TEXTS)))})
    out = []
    for part in terms.text_parts([batch]):
        rows, words = terms.text_runs(part["text"], member)
        out += zip(part["number"].take(pa.array(rows)).to_pylist(), words.to_pylist())
    return out


def expected(pattern):
    return [(i, "".join(c.lower() if c.isascii() else c for c in run)) for i, t in enumerate(TEXTS) for run in re.findall(pattern, t or "")]


def test_latin_runs(monkeypatch):
    assert found(monkeypatch, latin_letters) == expected("[A-Za-z\u00C0-\u00FF]+")


def test_runs_of_all_scripts(monkeypatch):
    assert found(monkeypatch, term_letters) == expected(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def test_tokens_of_a_slice():
    own = ByteTokenizer(default_byte_tokenizer())
    texts = pa.array(TEXTS)
    ids, _ = own.encode(texts.slice(5, 60))
    assert ids.tolist() == [i for t in TEXTS[5:65] for i in own.tokenizer.encode(t or "", add_special_tokens=False).ids + [2]]
