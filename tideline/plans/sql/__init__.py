"""Reference SQL of the jobs, one file per query, used by the tests.

Each file states a query's result in plain SQL over the raw tables registered
as views under their names; the tests run it under DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def load_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
