"""Row filters used by report pages: optional parameters, value sets, search, date ranges.

Each returns a Column predicate (or the DataFrame filtered by it); parameters
are bound as literals, never concatenated into SQL text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def optional_equals(params: Mapping[str, object]) -> Column:
    """AND of ``col == value`` for every parameter that is given (None means no filter)."""
    terms = [F.col(c) == F.lit(v) for c, v in params.items() if v is not None]
    return reduce(lambda a, b: a & b, terms, F.lit(True))


def in_sets(allowed: Mapping[str, Iterable]) -> Column:
    """AND over columns of ``col IN values``; an empty or missing set does not filter."""
    terms = [F.col(c).isin(*list(vals)) for c, vals in allowed.items() if vals]
    return reduce(lambda a, b: a & b, terms, F.lit(True))


def search(text: str, columns: Iterable[str]) -> Column:
    """Case-insensitive substring match of ``text`` in any of ``columns``."""
    q = F.lit(text.lower())
    terms = [F.coalesce(F.lower(F.col(c)).contains(q), F.lit(False)) for c in columns]
    return reduce(lambda a, b: a | b, terms, F.lit(False))


def prefix_any(column: str, prefixes: Iterable[str]) -> Column:
    """``column`` starts with one of ``prefixes`` (SKU families, for instance)."""
    terms = [F.col(column).startswith(p) for p in prefixes]
    return reduce(lambda a, b: a | b, terms, F.lit(False))


def last_days(df: DataFrame, date_column: str, days: int, as_of: dt.date) -> DataFrame:
    """Rows of the last ``days`` days before ``as_of`` (inclusive); 0 keeps every row."""
    if days <= 0:
        return df
    return df.where(F.col(date_column) >= F.date_sub(F.lit(as_of), days))
