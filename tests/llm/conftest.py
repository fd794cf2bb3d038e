"""Small hand-made documents with nulls, repeats, ties and clashing extra columns."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text, lang, source) rows."""
    def build(rows):
        return spark.createDataFrame([(i, t, lang, s, None if t is None else len(t)) for i, t, lang, s in rows], DOCUMENTS)

    return build


@pytest.fixture
def odd_documents(documents):
    """Null and empty texts, repeated rows, copies that differ in white space, one very long text, a null id."""
    base = "the quick brown fox jumps over the lazy dog and runs far away into the dark green forest tonight"
    rows = [(1, base, "en", "a"), (2, base.replace(" ", "  "), "en", "a"), (3, None, None, None), (4, "", "en", "b"),
            (5, " \t\n", "de", "b"), (6, base.upper(), "en", None), (7, base + " again", "en", "c"),
            (7, base + " again", "en", "c"), (8, "wort " * 50_000, "de", "c"), (None, "ein kurzer text", "de", "a"),
            (9, "ein kurzer text", "de", "d"), (10, " x y", "fr", "d"), (11, "tiny", "fr", "d")]
    return documents(rows)
