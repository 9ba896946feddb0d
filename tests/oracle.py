"""Comparing Spark results with DuckDB reference statements."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb

SOURCES = ("movies", "genres", "movie_genres", "persons", "professions",
           "principals", "name_professions")


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6f}"))
        elif isinstance(v, (bool, int)):
            out.append((2, f"{int(v):020d}"))
        else:
            out.append((3, str(v)))
    return tuple(out)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (date, datetime)) or isinstance(b, (date, datetime)):
        return str(a) == str(b)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-12) -> None:
    """Equal as multisets of rows, floats compared with a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a_sorted = sorted(actual, key=_key)
    e_sorted = sorted(expected, key=_key)
    bad = [(x, y) for x, y in zip(a_sorted, e_sorted)
           if len(x) != len(y) or not all(_same(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
