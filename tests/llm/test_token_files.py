"""Token files against direct tokenisation, and their packed blocks against the numbers packed."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tideline.llm import token_files


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(token_files.default_byte_tokenizer())


def ids_of(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")


ODD = ["", None, " ", "  a", "a  ", "a   b", "a \n b", "a\n\nb", "one.\nTwo\n  three", "it's we'll 'S '", "x <|endoftext|>  <|endoftext|> y", "a  <|endoftext|>",
       "café  été   b   c", "日本語 \U0001f600 !!", "NUL\0 \r\n\t end ", "a.b,c 1,000 ...", "word " * 9000, "x" * 30_000]


def test_split_texts_give_the_same_ids(tokenizer):
    own = token_files.ByteTokenizer(token_files.default_byte_tokenizer())
    ids, offsets = own.encode(pa.array(ODD))
    for text, a, b in zip(ODD, offsets[:-1], offsets[1:]):
        assert ids[a:b].tolist() == ids_of(tokenizer, text).tolist(), text


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab'sZ19(->| .,<|\n\t\r  　\u0085éßđ日\x1c"), max_size=12), min_size=1, max_size=8))
def test_random_texts_give_the_same_ids(tokenizer, texts):
    own = token_files.byte_tokenizer(token_files.default_byte_tokenizer(), 2)
    ids, _ = own.encode(pa.array(texts))
    assert ids.tolist() == [i for t in texts for i in ids_of(tokenizer, t).tolist()]


def test_blocks_hold_any_numbers():
    rng = np.random.default_rng(3)
    blocks = [rng.integers(0, 1 << w, token_files.BLOCK) for w in range(33)]
    blocks += [np.where(rng.random(token_files.BLOCK) < p, 2**32 - 1, 7) for p in (0.001, 0.019, 0.5, 1)]
    ids = np.concatenate(blocks).astype(np.uint32)
    packed = token_files.encode_blocks(ids)
    starts = np.concatenate([[0], np.cumsum([len(b) for b in packed])[:-1]])
    assert (token_files.decode_blocks(b"".join(packed), starts) == ids).all()
    assert len(packed[10]) < 10 * token_files.BLOCK / 8 * 1.1  # ten bits a number and few exceptions


def test_round_trip_of_odd_texts(documents, tokenizer, tmp_path):
    texts = dict(enumerate(ODD))
    docs = documents([(i, t, "en", "a") for i, t in reversed(texts.items())] + [(None, "no id", "en", "a"), (3, "again", "en", "a")])
    files = token_files.write_token_files(docs, str(tmp_path), token_files.default_byte_tokenizer())
    rows = sorted(token_files.read_token_files(files, str(tmp_path)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted([*texts, 3]) + [None]
    at = 0
    for r in rows:
        assert r.start == at
        at += len(r.ids) // 4
        expected = ["no id"] if r.doc_id is None else [texts[r.doc_id]] + ["again"] * (r.doc_id == 3)
        assert bytes(r.ids) in {ids_of(tokenizer, t).tobytes() for t in expected}
    path = next(f.path for f in files.collect() if f.ids > 2 * token_files.BLOCK)
    with pa.OSFile(path) as stream:
        file = token_files.TokenFile(stream)
        whole = file.read(0, file.ids)
        assert (file.read(4000, 8500) == whole[4000:8500]).all() and not len(file.read(5, 5))


def test_documents(spark, sf001, tokenizer):
    got = {r.doc_id: r for r in token_files.document_tokens(spark, sf001).collect()}
    at = 0
    for doc_id, text in sorted(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()):
        ids = ids_of(tokenizer, text)
        assert tuple(got.pop(doc_id)) == (doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert not got


def test_empty_table(documents, tmp_path):
    files = token_files.write_token_files(documents([]), str(tmp_path), token_files.default_byte_tokenizer())
    assert token_files.read_token_files(files, str(tmp_path)).count() == 0
