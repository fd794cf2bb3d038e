"""Every query with reference SQL must equal that SQL run under DuckDB."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.helpers import assert_frames_match, duckdb_result
from tideline.plans.sql import all_sql

PLAN_MODULES = ["manufacturing", "finance", "gaming", "healthcare", "risk", "usage", "audit", "screening",
                "features", "graph", "models"]


def query_function(name: str):
    for m in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"tideline.plans.{m}")
        except ModuleNotFoundError:
            continue
        fn = getattr(mod, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(all_sql()))
def test_query_equals_reference_sql(spark, sf001, name):
    got = query_function(name)(spark, sf001).toPandas()
    want = duckdb_result(sf001, all_sql()[name])
    assert_frames_match(got, want)


@pytest.mark.parametrize("name", sorted(all_sql()))
def test_query_equals_reference_sql_on_odd_rows(spark, name):
    """The same comparison on the small copy with nulls, repeated rows and repeated keys, when present."""
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables")
    got = query_function(name)(spark, odd).toPandas()
    want = duckdb_result(odd, all_sql()[name])
    assert_frames_match(got, want)
