"""Slice and dice: a star reduced to the fact rows that match filters.

``sliced(star, filters)`` returns a star like the given one whose fact holds
only matching rows, so every cube and report works on it unchanged. Each
filter goes to the table that owns its attribute: to the scan of the fact,
or to a dimension behind a bridge, whose matching keys are then followed
back to the fact with semi-joins. A fact row therefore counts once, however
many matches it has.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.model import Star


@dataclass(frozen=True)
class Between:
    """All values from ``lowest`` to ``highest``, both included."""

    lowest: int | float | str
    highest: int | float | str


def _matches(column: str, wanted: Collection | Between) -> Column:
    if isinstance(wanted, Between):
        return F.col(column).between(wanted.lowest, wanted.highest)
    if isinstance(wanted, str):
        raise TypeError(f"the filter on {column} is text; give a list of values or a Between")
    return F.col(column).isin([v for v in wanted if v is not None])


def sliced(star: Star, filters: Mapping[str, Collection | Between]) -> Star:
    """``star`` with only the fact rows that match every filter.

    ``filters`` maps dimension names to a list of values or a ``Between``.
    Null matches nothing, and an empty list leaves no row. Filters behind one
    bridge hold for one and the same bridge row: with a birth year and a
    profession, a single credited person has both.
    """
    model = star.model

    def home(hop: str | None) -> str | None:
        return None if hop in star.fact_carries else hop

    tests: dict[str | None, list[Column]] = {}
    for name, wanted in filters.items():
        d = model.dimension(name)
        tests.setdefault(home(d.hop), []).append(_matches(d.source_column, wanted))
    needed = {h for hop in tests for h in model.hop_path(hop, star.fact_carries)}

    def matching(rows: DataFrame, hop: str | None) -> DataFrame:
        for test in tests.get(hop, []):
            rows = rows.where(test)
        for h in model.hops:
            if h.name in needed and home(h.parent) == hop:
                rows = rows.join(matching(star.table(h.table), h.name).select(h.key), h.key, "left_semi")
        return rows

    return replace(star, tables={**star.tables, model.fact: matching(star.fact, None)})
