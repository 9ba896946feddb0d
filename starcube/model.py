"""Declarative model of a star schema: tables, join hops, dimensions, measures.

The operators know nothing about movies. A ``StarModel`` says how tables
hang together (each ``Hop`` joins one table to the fact or to another hop),
which attribute each named ``Dimension`` reads, and how each ``Measure``
aggregates. A ``Star`` pairs a model with the DataFrames for its tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

MEAN = "mean"            # floating mean of the non-null values
SUM = "sum"              # sum of the non-null values, as bigint for integers
TRUNCATED_MEAN = "truncated_mean"   # integer sum divided by count, toward zero
COUNT = "count"          # number of rows with a value


@dataclass(frozen=True)
class Hop:
    """Inner equi-join of ``table`` on ``key`` to the rows reached so far.

    ``parent`` names the hop whose table holds ``key`` (``None`` for the
    fact). ``unique`` says the table holds one row per key (a dimension);
    a bridge fans rows out. ``small`` marks a table of bounded size (a fixed
    code list), which is joined as is and left to Spark's broadcast size
    check; other hops get the rows pre-aggregated by the join key first, so
    only one partial row per key and task crosses the shuffle.
    """

    name: str
    table: str
    key: str
    parent: str | None = None
    unique: bool = True
    small: bool = False


@dataclass(frozen=True)
class Dimension:
    """A named attribute to group by: column ``column`` of hop ``hop``'s table."""

    name: str
    hop: str
    column: str | None = None

    @property
    def source_column(self) -> str:
        return self.column or self.name


@dataclass(frozen=True)
class Measure:
    """An aggregate over a column of the fact (``hop=None``) or of a hop's table.

    ``exact_scale`` makes a floating mean exact: values are summed as
    decimals with that many fractional digits, so the mean is the correctly
    rounded quotient whatever the partitioning or summation order, and a
    later half-up rounding sees the true value (a mean of exactly 6.475
    rounds to 6.48, where a double sum can drift to 6.4749999...).
    """

    name: str
    column: str
    kind: str = SUM
    hop: str | None = None
    exact_scale: int | None = None


@dataclass(frozen=True)
class StarModel:
    fact: str
    fact_key: str
    hops: tuple[Hop, ...]
    dimensions: tuple[Dimension, ...]
    measures: tuple[Measure, ...]

    def hop(self, name: str) -> Hop:
        for h in self.hops:
            if h.name == name:
                return h
        raise KeyError(f"unknown hop {name!r}")

    def dimension(self, name: str) -> Dimension:
        for d in self.dimensions:
            if d.name == name:
                return d
        known = ", ".join(d.name for d in self.dimensions)
        raise ValueError(f"unknown dimension {name!r}; known: {known}")

    def measure(self, name: str) -> Measure:
        for m in self.measures:
            if m.name == name:
                return m
        known = ", ".join(m.name for m in self.measures)
        raise ValueError(f"unknown measure {name!r}; known: {known}")

    def hop_path(self, hop: str | None, carried: frozenset[str] = frozenset()) -> list[str]:
        """``hop`` and its ancestors up to the fact, skipping carried hops."""
        path = []
        while hop is not None and hop not in carried:
            path.append(hop)
            hop = self.hop(hop).parent
        return path

    def columns_of(self, table: str, carried: frozenset[str] = frozenset()) -> list[str]:
        """Columns of ``table`` the model refers to: join keys, dimension
        attributes and measure columns (for the fact, also those of the hops
        it carries)."""
        def on(hop: str | None) -> bool:
            if table == self.fact:
                return hop is None or hop in carried
            return hop is not None and self.hop(hop).table == table

        cols: list[str] = []
        if table == self.fact:
            cols.append(self.fact_key)
        for h in self.hops:
            if h.table == table:
                cols.append(h.key)
            parent_here = on(h.parent) if h.parent is not None else table == self.fact
            if parent_here and h.name not in carried:
                cols.append(h.key)
        cols += [d.source_column for d in self.dimensions if on(d.hop)]
        cols += [m.column for m in self.measures if on(m.hop)]
        return list(dict.fromkeys(cols))

    def attribute_hop(self, column: str) -> str | None:
        """Hop whose table holds ``column`` as a dimension or measure column."""
        for d in self.dimensions:
            if d.source_column == column or d.name == column:
                return d.hop
        for m in self.measures:
            if m.column == column:
                return m.hop
        raise ValueError(f"unknown attribute {column!r}")


@dataclass
class Star:
    """A model plus the DataFrame of each of its tables.

    ``fact_carries`` lists hops whose attributes are already columns of the
    fact DataFrame (a one-to-one dimension built from the same source rows),
    so the cube reads them without a self-join.

    ``copies`` lists tables whose exact repeated rows count once, with the
    key on which repeated rows are copies (an empty key: all columns). The
    repeats are removed when a query reads the table, over the key plus the
    columns that query uses, so a query never reads or shuffles the rest.
    """

    model: StarModel
    tables: dict[str, DataFrame | Callable[[], DataFrame]]
    fact_carries: frozenset[str] = field(default_factory=frozenset)
    copies: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def fact(self) -> DataFrame:
        return self.table(self.model.fact)

    def table(self, name: str) -> DataFrame:
        """The table's DataFrame; a table given as a builder is built on
        first use, so queries pay only for the tables they read."""
        df = self.tables[name]
        if callable(df):
            df = self.tables[name] = df()
        return df

    def rows(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """Table ``name`` reduced to ``columns`` (all if ``None``), each
        underlying row once if the table repeats rows."""
        df = self.table(name)
        cols = list(columns) if columns is not None else list(df.columns)
        if name not in self.copies:
            return df.select(*cols)
        key = list(self.copies[name]) or list(df.columns)
        wide = key + [c for c in cols if c not in key]
        return df.select(*wide).distinct().select(*cols)
