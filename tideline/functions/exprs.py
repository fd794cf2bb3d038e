"""Column expression helpers shared by the jobs.

Everything here returns a ``Column`` made of built-in functions, so the
expressions stay inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_text(c: str | Column) -> Column:
    """upper(trim(c)): the canonical form used to group dirty category text."""
    return F.upper(F.trim(col_(c)))


def clamp(c: str | Column, lo: float, hi: float) -> Column:
    """Limit a value to [lo, hi]; null stays null."""
    x = col_(c)
    return F.when(x.isNull(), None).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(col_(num), F.nullif(col_(den), F.lit(0)))


def great_circle_km(lat1, lon1, lat2, lon2) -> Column:
    """Spherical (acos form) distance in km; the cosine is clamped to [-1, 1]."""
    la1, lo1, la2, lo2 = (F.radians(col_(c)) for c in (lat1, lon1, lat2, lon2))
    cos_angle = F.sin(la1) * F.sin(la2) + F.cos(la1) * F.cos(la2) * F.cos(lo2 - lo1)
    return F.lit(EARTH_RADIUS_KM) * F.acos(F.least(F.greatest(cos_angle, F.lit(-1.0)), F.lit(1.0)))


def lookup(c: str | Column, mapping: Mapping, default=None) -> Column:
    """Exact-text dictionary lookup as an inline map (no join, no UDF)."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    m = F.create_map(*pairs)
    # try_element_at: a missing (or null) key gives null instead of an ANSI error
    value = F.try_element_at(m, col_(c))
    return value if default is None else F.coalesce(value, F.lit(default))


def ladder(value: str | Column, steps: Sequence[tuple], otherwise=None, op: str = ">=") -> Column:
    """Threshold ladder: first (threshold, label) whose test holds wins."""
    x = col_(value)
    expr = None
    for threshold, label in steps:
        test = {">=": x >= threshold, ">": x > threshold, "<": x < threshold, "<=": x <= threshold}[op]
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(otherwise)) if otherwise is not None else expr


# Text values read as "yes" by the application forms' boolean coercion.
YES_VALUES = ("YES", "Y", "TRUE", "T", "1", "1.0")


def to_flag(c: str | Column) -> Column:
    """Yes/no text or boolean → 1/0 int; null stays null."""
    x = col_(c)
    return F.when(x.isNull(), None).otherwise(
        norm_text(x.cast("string")).isin(*YES_VALUES).cast("int"))


def is_blank(c: str | Column, placeholders: Iterable[str] = ("NONE", "NAN", "NULL", "N/A", "")) -> Column:
    """True when a text value is null, empty after trim or a placeholder."""
    x = col_(c)
    return x.isNull() | norm_text(x).isin(*placeholders)


def try_date(c: str | Column) -> Column:
    """Parse yyyy-MM-dd text to a date; unparseable text gives null (ANSI-safe)."""
    return F.try_to_date(col_(c).cast("string"), "yyyy-MM-dd")


def age_years(born: str | Column, at: str | Column) -> Column:
    """Age in years as days / 365.25."""
    return F.datediff(col_(at), col_(born)) / F.lit(365.25)


def first_digit(c: str | Column) -> Column:
    """Leading non-zero digit of |x| (1..9), null for null, 0 or non-finite."""
    x = F.abs(col_(c).cast("double"))
    text = F.format_string("%.6e", x)
    d = F.substring(text, 1, 1).cast("int")
    return F.when(x.isNull() | (x == 0) | F.isnan(x) | (x == float("inf")), None).otherwise(d)


def uniform_hash(seed: int, *cols: str | Column) -> Column:
    """Deterministic pseudo-uniform number in [0, 1) from the row's key.

    Unlike ``DataFrame.sample`` it does not depend on partitioning, so the
    same seed and input always select the same rows.
    """
    h = F.xxhash64(F.lit(seed), *[col_(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def least_strict(*cols) -> Column:
    """least() that is null when any input is null (Spark's least skips nulls)."""
    cs = [col_(c) if not isinstance(c, (int, float)) else F.lit(c) for c in cols]
    any_null = cs[0].isNull()
    for c in cs[1:]:
        any_null = any_null | c.isNull()
    return F.when(any_null, None).otherwise(F.least(*cs))


def greatest_strict(*cols) -> Column:
    """greatest() that is null when any input is null (Spark's greatest skips nulls)."""
    cs = [col_(c) if not isinstance(c, (int, float)) else F.lit(c) for c in cols]
    any_null = cs[0].isNull()
    for c in cs[1:]:
        any_null = any_null | c.isNull()
    return F.when(any_null, None).otherwise(F.greatest(*cs))
