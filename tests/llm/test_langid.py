"""Language models: probabilities sum to one, held-out accuracy, odd texts."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest

from tideline.llm import langid


def counts_of(texts_by_lang):
    from collections import Counter

    rows = []
    for lang, text in texts_by_lang.items():
        codes, _ = langid.symbols([text])
        grams = Counter(codes[i:i + langid.ORDER].astype("<u4").tobytes() for i in range(len(codes) - langid.ORDER + 1)
                        if codes[i + langid.ORDER - 1] != langid.EDGE)
        rows += [(lang, g, n) for g, n in grams.items()]
    return pd.DataFrame(rows, columns=["lang", "gram", "n"])


def test_probabilities_after_a_context_sum_to_one():
    models = langid.fit_models(counts_of({"x": "abab abba baba aabb ba ab", "y": "bbbb aaaa bb aa"}))
    alphabet = np.array([ord("a"), ord("b"), langid.BLANK])
    for context in ("aba", " ab", "bb "):
        total = 0
        for c in alphabet:
            codes = np.array([[ord(x) for x in context] + [c]], np.uint32)
            logs = np.zeros(2)
            for k in range(langid.ORDER - 1, -1, -1):
                h = langid.sequence_hash(codes[:, langid.ORDER - 1 - k:])
                at = np.searchsorted(models.keys[k], h)[0]
                if at < len(models.keys[k]) and models.keys[k][at] == h[0]:
                    logs += models.logs[k][at]
                    break
                before = langid.sequence_hash(codes[:, langid.ORDER - 1 - k:-1])
                at = np.searchsorted(models.keys[k - 1], before)[0]
                if at < len(models.keys[k - 1]) and models.keys[k - 1][at] == before[0]:
                    logs += models.backoff[k - 1][at]
            total = total + np.exp(logs)
        # a fourth of the uniform floor is left for symbols never seen
        assert np.all(total <= 1.0001) and np.all(total > 0.85)


def test_held_out_accuracy(spark, sf001):
    rows = langid.predicted_languages(spark, sf001).collect()
    docs = {r.doc_id: r for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    right = total = 0
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1
        if r.held_out:
            total += 1
            right += r.lang_pred == docs[r.doc_id].lang
        if re.search(r"[^\W\d_]", docs[r.doc_id].text or ""):
            assert not r.rejected and r.lang_pred != "und"
    assert right >= 0.97 * total


def test_texts_in_an_unlabelled_language_are_rejected(spark, sf001, documents):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang")
    # made up for the test: a garbled text and short ones under a wrong label
    garbled = documents([(-i, "xqzj wvkq zzxq jjqw kxzv qqjx", "en", "a") for i in range(1, 4)] + [(-i, "zq xj", "de", "a") for i in range(4, 40)])
    known = docs.where("lang <> 'es'")
    models = langid.train(known.where(~langid.held_out()).unionByName(garbled.select("doc_id", "text", "lang")))
    rows = langid.identify(docs.where(langid.held_out()), models).where("length(text) > 40").collect()
    unknown = [r.rejected for r in rows if r.lang == "es"]
    assert len(unknown) > 20 and sum(unknown) >= 0.95 * len(unknown)
    assert not [r.doc_id for r in rows if r.lang != "es" and r.rejected and re.search(r"[^\W\d_]", r.text)]


def test_odd_texts_and_clashing_columns(documents):
    from pyspark.sql import functions as F

    rows = [(i, "the cat sat on the mat and the dog ran", "en", "a") for i in range(30)]
    rows += [(100 + i, "der hund und die katze sind auf der matte", "de", "a") for i in range(30)]
    models = langid.train(documents(rows))
    odd = documents([(1, None, None, None), (2, "", "en", "a"), (3, "123 !?", "en", "a"), (4, "the dog " * 50_000, None, "a"),
                     (5, "der hund\0und", None, "a"), (None, "the mat", "de", "a")])
    got = {r.doc_id: r for r in langid.identify(odd.withColumn("score", F.lit("mine")), models).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert [got[i].lang_pred for i in (4, 5, None)] == ["en", "de", "en"]
    assert got[1].score == 0 and 0 < got[4].score <= 1


def test_result_does_not_depend_on_neighbours():
    models = langid.fit_models(counts_of({"x": "abab abba baba aabb ba ab", "y": "bbbb aaaa bb aa"}))
    alone = models.nats(["abba b"])[0][0]
    assert models.nats(["zz zz", "abba b", "q"])[0][1] == pytest.approx(alone)


def test_no_labelled_documents(documents):
    models = langid.train(documents([(1, "text", None, "a")]))
    assert [r.lang_pred for r in langid.identify(documents([(1, "text", None, "a")]), models).collect()] == ["und"]
    assert langid.keep_identified(documents([])).count() == 0


def test_kept_rows_come_back_unchanged(documents):
    from pyspark.sql import functions as F

    rows = [(i, "the cat sat on the mat and the dog ran", "en", "a") for i in range(60)] + [(99, "123", "en", "a"), (98, None, None, "a")]
    docs = documents(rows).withColumns({n: F.lit("mine") for n in ("score", "nats", "rejected", "a.b")})
    kept = langid.keep_identified(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect()) == sorted(r for r in docs.collect() if r.doc_id < 98)
