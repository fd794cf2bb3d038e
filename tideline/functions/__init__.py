"""Reusable column expressions; all are built-in Spark expressions (codegen)."""

from tideline.functions.exprs import (
    age_years,
    clamp,
    first_digit,
    great_circle_km,
    greatest_strict,
    is_blank,
    ladder,
    least_strict,
    lookup,
    norm_text,
    safe_div,
    to_flag,
    try_date,
    uniform_hash,
)

__all__ = [
    "age_years", "clamp", "first_digit", "great_circle_km", "greatest_strict", "is_blank", "ladder", "least_strict",
    "lookup", "norm_text", "safe_div", "to_flag", "try_date", "uniform_hash",
]
