"""Web archives: an exact round trip of payloads and records."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from tideline.llm import warc

PAGES = "page_id long, url string, html string"
LARGE = "<p>café</p>\r\n\r\nWARC/1.1\r\n" * 60


@pytest.fixture
def pages(spark):
    rows = [(1, "http://a/1", LARGE), (2, "http://a/ 2\r\nX: y", LARGE), (9, None, LARGE), (3, "http://a/3", "small"), (4, "u", "small"),
            (5, "u", None), (6, "u", ""), (7, "http://a/7", "x" * 3_000_000), (None, "u", LARGE), (8, "u", "y" * 1000), (8, "u", "y" * 1000)]
    return spark.createDataFrame(rows, PAGES)


def expected(rows):
    shared = defaultdict(list)
    for r in rows:
        shared[r.html or ""].append(r.page_id)
    out = []
    for r in rows:
        payload = (r.html or "").encode()
        best = max((i for i in shared[r.html or ""] if i is not None), default=None)
        revisit = len(payload) >= 1000 and best is not None and best != r.page_id
        out.append((r.page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", best if revisit else None))
    return sorted(out, key=repr)


def test_round_trip_of_odd_pages(pages, tmp_path):
    rows = pages.collect()
    chunks = warc.archive_pages(pages, str(tmp_path)).collect()
    last = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in chunks if r["last"]]
    assert sorted(last, key=repr) == expected(rows)
    seven = sorted((r for r in chunks if r.page_id == 7), key=lambda r: r.chunk)
    assert len(seven) == 12 and b"".join(r.data for r in seven) == b"x" * 3_000_000
    assert b"".join(r.data for r in chunks if r.page_id == 9) == LARGE.encode()


def test_pages(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    assert sorted((tuple(r) for r in warc.archived_pages(spark, sf001).collect()), key=repr) == expected(rows)


def test_empty_table(spark, tmp_path):
    assert warc.archive_pages(spark.createDataFrame([], PAGES), str(tmp_path)).count() == 0
