"""Reference SQL statements that state what a job returns.

Each ``sql/<name>.sql`` file is one DuckDB statement over the seven source
tables registered as views under their own names (``movies``, ``genres``,
...). They are written from the jobs' definitions, independently of the
Spark code, and the tests compare each job with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_statements() -> dict[str, str]:
    return {name: load(name) for name in names()}
