"""The cube: measures grouped by named dimensions along the star's join hops.

``cube(star, measures, dimensions)`` joins only the hops the requested
dimensions need, each hop once, so any mix of dimensions works and, for
example, a person's name and career profession share one credit row.

Bridges repeat fact rows (a movie counts fully in each of its genres and
once per credit), and the engine keeps those repeats: that is the answer.
To keep the fan-out cheap it aggregates eagerly. Measures are carried as
partial sums and counts, and before each join to a large table the rows are
grouped by the join key and the dimensions already reached. Summing
partials is exact for sums and counts, and the means are formed from them
only at the end. Grouping by the join key before the shuffle also defuses
skew: a person credited on a third of all titles leaves one partial row per
task, not a third of the rows in one partition.

Two bridges of one fact row multiply each other. One that leads on to a large
table is therefore followed to its end and counted by key and dimension before
it meets the fact, so that no product of bridges is shuffled to that table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starcube.model import COUNT, MEAN, SUM, TRUNCATED_MEAN, Dimension, Hop, Measure, Star

ORDER_BY_MEASURES = "measures"
ORDER_BY_DIMENSIONS = "dimensions"

_ROWS = "__rows"


def _sum_name(m: Measure) -> str:
    return f"__{m.name}__sum"


def _count_name(m: Measure) -> str:
    return f"__{m.name}__count"


def _unique(items: Iterable[str]) -> list[str]:
    seen: list[str] = []
    for item in items:
        if item not in seen:
            seen.append(item)
    return seen


def _partials(m: Measure, value: Column, weight: Column | None) -> list[Column]:
    """Partial sum and count columns of one measure for one row.

    ``weight`` is the number of underlying rows a pre-aggregated row stands
    for; it is needed only for a measure whose column joins in after an
    aggregation.
    """
    present = value.isNotNull()
    if m.kind == MEAN:
        # decimal(18, s) sums to decimal(28, s); dividing that by the count
        # keeps 20 fractional digits before the one rounding to double.
        total = value.cast(f"decimal(18,{m.exact_scale})" if m.exact_scale is not None
                           else "double")
    elif m.kind == COUNT:
        total = present.cast("long")
    else:
        total = value.cast("long") if m.kind == TRUNCATED_MEAN else value
    count = present.cast("long")
    if weight is not None:
        total = total * weight
        count = F.when(present, weight).otherwise(F.lit(0).cast("long"))
    cols = [total.alias(_sum_name(m))]
    if m.kind in (MEAN, TRUNCATED_MEAN):
        cols.append(count.alias(_count_name(m)))
    return cols


def _final(m: Measure) -> Column:
    total = F.col(_sum_name(m))
    if m.kind in (SUM, COUNT):
        return total.alias(m.name)
    count = F.col(_count_name(m))
    if m.kind == MEAN:
        if m.exact_scale is not None:
            # Each aggregation level widens the sum's precision, and a wider
            # dividend leaves fewer fractional digits in the quotient; back
            # at 28 digits the quotient keeps 20.
            total = total.cast(f"decimal(28,{m.exact_scale})")
        return F.when(count > 0, (total / count).cast("double")).alias(m.name)
    truncated = F.expr(f"`{_sum_name(m)}` div `{_count_name(m)}`").cast("int")
    return F.when(count > 0, truncated).alias(m.name)


def _partial_names(measures: Sequence[Measure]) -> list[str]:
    names = []
    for m in measures:
        names.append(_sum_name(m))
        if m.kind in (MEAN, TRUNCATED_MEAN):
            names.append(_count_name(m))
    return names


def measure_order(measures: Sequence[str], dimensions: Sequence[str]) -> list[Column]:
    """Best first: each measure descending with nulls last, then the groups."""
    return ([F.col(m).desc_nulls_last() for m in measures]
            + [F.col(d).asc_nulls_first() for d in dimensions])


def dimension_order(dimensions: Sequence[str]) -> list[Column]:
    """The groups ascending, nulls first."""
    return [F.col(d).asc_nulls_first() for d in dimensions]


@dataclass
class _Route:
    """The hops a query joins, in join order, and what each contributes.

    Hops whose attributes the fact carries count as the fact (key ``None``).
    """

    plan: list[Hop]
    dims_on: dict[str | None, list[Dimension]]
    measures_on: dict[str | None, list[Measure]]
    required_on: dict[str | None, list[str]]
    carried: frozenset[str]

    def home(self, hop: str | None) -> str | None:
        return None if hop is None or hop in self.carried else hop

    def parent_of(self, h: Hop) -> str | None:
        return self.home(h.parent)

    def columns_of(self, hop: str | None, key_of_hop: str | None = None) -> list[str]:
        """Columns read from the fact (``None``) or a hop's table: its join
        key, the keys of the hops joined through it, its attributes."""
        children = [u.key for u in self.plan if self.parent_of(u) == hop]
        return _unique(([key_of_hop] if key_of_hop else []) + children
                       + [d.source_column for d in self.dims_on[hop]]
                       + [m.column for m in self.measures_on[hop]]
                       + self.required_on.get(hop, []))


def _route(star: Star, ds: Sequence[Dimension], ms: Sequence[Measure],
           require: Sequence[str]) -> _Route:
    model, carried = star.model, star.fact_carries

    def home(hop: str | None) -> str | None:
        return None if hop is None or hop in carried else hop

    required: dict[str | None, list[str]] = {}
    for attr in require:
        required.setdefault(home(model.attribute_hop(attr)), []).append(attr)
    needed: list[str] = []
    for hop in [d.hop for d in ds] + [m.hop for m in ms] + [model.attribute_hop(a) for a in require]:
        for h in model.hop_path(hop, carried):
            if h not in needed:
                needed.append(h)
    order_of = {h.name: i for i, h in enumerate(model.hops)}
    depth = {n: len(model.hop_path(n, carried)) for n in needed}
    plan = [model.hop(n) for n in sorted(needed, key=lambda n: (depth[n], order_of[n]))]
    return _Route(plan,
                  {hop: [d for d in ds if home(d.hop) == hop] for hop in [None, *needed]},
                  {hop: [m for m in ms if home(m.hop) == hop] for hop in [None, *needed]},
                  required, carried)


def _hop_rows(star: Star, route: _Route, h: Hop) -> DataFrame:
    """The columns a query needs of a hop's table, without rows that lack a required one."""
    table = star.rows(h.table, route.columns_of(h.name, h.key))
    for attr in route.required_on.get(h.name, []):
        table = table.where(F.col(attr).isNotNull())
    return table


def _multiplied_bridges(star: Star, route: _Route) -> dict[str, list[Hop]]:
    """Bridges of the fact that stand beside another one and lead on to a large table, with the hops behind them."""
    bridges = [h for h in route.plan if not h.unique and route.parent_of(h) is None]
    behind = {b.name: [h for h in route.plan if h is not b and b.name in star.model.hop_path(h.name, route.carried)]
              for b in bridges}
    return {b: hops for b, hops in behind.items() if len(bridges) > 1 and any(not h.small for h in hops)}


def _counted(star: Star, route: _Route, bridge: Hop, behind: Sequence[Hop]) -> DataFrame:
    """How many rows of a bridge and the hops behind it share a key and dimensions."""
    dims = [bridge.key]
    rows = None
    for h in (bridge, *behind):
        rows = _hop_rows(star, route, h) if rows is None else rows.join(_hop_rows(star, route, h), h.key)
        for d in route.dims_on[h.name]:
            rows = rows.withColumnRenamed(d.source_column, d.name)
            dims.append(d.name)
    return rows.groupBy(*dims).agg(F.count(F.lit(1)).alias(_ROWS))


def _times(m: Measure, rows: Column) -> list[Column]:
    """A measure's partial sum and count for ``rows`` equal rows."""
    total = F.col(_sum_name(m))
    if m.kind == MEAN and m.exact_scale is not None:
        # A count of nine digits keeps the product's scale within Spark's 38 digits.
        total = (total * rows.cast("decimal(9,0)")).cast(f"decimal(28,{m.exact_scale})")
    else:
        total = total * rows
    return [total.alias(_sum_name(m)), *[(F.col(n) * rows).alias(n) for n in _partial_names([m])[1:]]]


def _measured(star: Star, ds: Sequence[Dimension], ms: Sequence[Measure],
              require: Sequence[str] = ()) -> DataFrame:
    """Rows with the dimensions ``ds`` and the partial sums and counts of
    ``ms``, joined along the star and not yet grouped by the dimensions."""
    model = star.model
    route = _route(star, ds, ms, require)
    plan = route.plan
    weighted = any(route.measures_on[h.name] for h in plan)

    # Rows at the fact's grain, with measures turned into partials.
    rows = star.rows(model.fact, route.columns_of(None))
    for attr in route.required_on.get(None, []):
        rows = rows.where(F.col(attr).isNotNull())
    fact_keys = _unique(h.key for h in plan if route.parent_of(h) is None)
    select = [F.col(k) for k in fact_keys]
    select += [F.col(d.source_column).alias(d.name) for d in route.dims_on[None]]
    for m in route.measures_on[None]:
        select += _partials(m, F.col(m.column), None)
    if weighted:
        select.append(F.lit(1).cast("long").alias(_ROWS))
    rows = rows.select(*select)
    # Columns whose values identify a row; pre-aggregating by a superset of
    # them cannot merge anything, so it is skipped.
    grain: set[str] | None = {model.fact_key} if model.fact_key in fact_keys else None
    present_dims = [d.name for d in route.dims_on[None]]
    partials = _partial_names(route.measures_on[None]) + ([_ROWS] if weighted else [])
    done: set[str] = set()

    def reachable(hops: list[Hop]) -> list[str]:
        return [u.key for u in hops if route.parent_of(u) is None or route.parent_of(u) in done]

    for name, behind in ({} if weighted else _multiplied_bridges(star, route)).items():
        bridge = model.hop(name)
        plan = [h for h in plan if h not in (bridge, *behind)]
        present_dims += [d.name for h in (bridge, *behind) for d in route.dims_on[h.name]]
        rows = rows.join(_counted(star, route, bridge, behind), bridge.key).select(
            *_unique(reachable(plan) + present_dims),
            *[c for m in route.measures_on[None] for c in _times(m, F.col(_ROWS))])
        grain = None

    for i, h in enumerate(plan):
        later = plan[i + 1:]
        group_keys = _unique([h.key] + reachable(later) + present_dims)
        if not h.small and (grain is None or not grain <= set(group_keys)):
            rows = rows.groupBy(*group_keys).agg(*[F.sum(p).alias(p) for p in partials])
            grain = set(group_keys)

        rows = rows.join(_hop_rows(star, route, h), h.key, "inner")
        done.add(h.name)

        hop_measures = route.measures_on[h.name]
        if hop_measures:
            weight = F.col(_ROWS) if weighted else None
            rows = rows.select("*", *[c for m in hop_measures
                                      for c in _partials(m, F.col(m.column), weight)])
            partials = partials + _partial_names(hop_measures)
        for d in route.dims_on[h.name]:
            if d.name != d.source_column:
                rows = rows.withColumnRenamed(d.source_column, d.name)
        present_dims += [d.name for d in route.dims_on[h.name]]

        keep = _unique(reachable(later) + present_dims + partials)
        dropped = set(rows.columns) - set(keep)
        rows = rows.select(*keep)
        if not h.unique or (grain is not None and grain & dropped):
            grain = None
    return rows


def cube(star: Star, measures: Sequence[str], dimensions: Sequence[str],
         require: Sequence[str] = (), order: str | None = ORDER_BY_MEASURES,
         collation: str | None = None) -> DataFrame:
    """Aggregate ``measures`` grouped by ``dimensions``.

    ``require`` names attributes that must be present: rows where any of them
    is null are left out before aggregating. ``order`` is
    ``"measures"`` (best first, ties by group), ``"dimensions"`` (by group)
    or ``None``. Output columns are the measures, then the dimensions.

    Text labels group by exact value. ``collation`` (a Spark collation such
    as ``"UNICODE_CI_RTRIM"``) groups text dimensions by that comparison
    instead, so ``Movie`` and ``movie `` fall together; the label shown is
    one of the group's spellings.
    """
    if not measures:
        raise ValueError("at least one measure is required")
    if not dimensions:
        raise ValueError("at least one dimension is required")
    ms = [star.model.measure(n) for n in _unique(measures)]
    ds = [star.model.dimension(n) for n in _unique(dimensions)]
    rows = _measured(star, ds, ms, require)
    dim_names = [d.name for d in ds]
    group_by = [F.col(d) for d in dim_names]
    if collation:
        text = {f.name for f in rows.schema.fields if isinstance(f.dataType, StringType)}
        group_by = [F.collate(F.col(d), collation).alias(d) if d in text else F.col(d)
                    for d in dim_names]
    result = (rows.groupBy(*group_by)
              .agg(*[F.sum(p).alias(p) for p in _partial_names(ms)])
              .select(*[_final(m) for m in ms], *dim_names))
    if order == ORDER_BY_MEASURES:
        result = result.orderBy(*measure_order([m.name for m in ms], dim_names))
    elif order == ORDER_BY_DIMENSIONS:
        result = result.orderBy(*dimension_order(dim_names))
    elif order is not None:
        raise ValueError(f"unknown order {order!r}")
    return result


def cube_with_subtotals(star: Star, measures: Sequence[str], dimensions: Sequence[str]) -> DataFrame:
    """``measures`` for every subset of ``dimensions``, down to the grand total.

    ``level`` names a row's dimensions, joined by commas; the others are null.
    Levels that need the same joins share them: their rows are grouped by all
    dimensions once, and the subtotals come from those groups. A level that
    needs no bridge therefore counts each fact row once.
    """
    ms = [star.model.measure(n) for n in _unique(measures)]
    ds = [star.model.dimension(n) for n in _unique(dimensions)]
    partials = [F.sum(p).alias(p) for p in _partial_names(ms)]
    families: dict[frozenset[str], list[list[Dimension]]] = {}
    for size in range(len(ds), -1, -1):
        for level in combinations(ds, size):
            hops = frozenset(h for d in level for h in star.model.hop_path(d.hop, star.fact_carries))
            families.setdefault(hops, []).append(list(level))
    parts = []
    for levels in families.values():
        own = [d for d in ds if any(d in level for level in levels)]
        names = [d.name for d in own]
        fine = _measured(star, own, ms).groupBy(*names).agg(*partials)
        if names:
            label = F.concat_ws(",", *[F.when(F.grouping(n) == 0, F.lit(n)) for n in names])
            found = fine.groupingSets([[F.col(d.name) for d in level] for level in levels], *names).agg(
                *partials, label.alias("level"))
        else:
            found = fine.withColumn("level", F.lit(""))
        types = {f.name: f.dataType for f in fine.schema.fields}
        parts.append((found, names, types))
    types = {n: t for _, names, own in parts for n, t in own.items() if n in names}
    columns = [d.name for d in ds]
    return reduce(DataFrame.unionByName, [
        found.select("level", *[F.col(n) if n in names else F.lit(None).cast(types[n]).alias(n) for n in columns],
                     *[_final(m) for m in ms])
        for found, names, _ in parts])


def joined_rows(star: Star, dimensions: Sequence[str], measures: Sequence[str] = (),
                require: Sequence[str] = ()) -> DataFrame:
    """The rows a cube aggregates: one per fact row and bridge match.

    Joins the hops the ``dimensions`` need, each once, and returns the
    fact key, the dimension attributes and the raw columns of ``measures``,
    without aggregating. Bridge fan-out is kept, so a movie appears once per
    genre or credit. Useful to inspect or export what a cube summarizes.
    """
    model = star.model
    ds = [model.dimension(n) for n in _unique(dimensions)]
    ms = [model.measure(n) for n in _unique(measures)]
    route = _route(star, ds, ms, require)
    rows = star.rows(model.fact, _unique([model.fact_key] + route.columns_of(None)))
    for h in route.plan:
        rows = rows.join(star.rows(h.table, route.columns_of(h.name, h.key)), h.key, "inner")
    for a in require:
        rows = rows.where(F.col(a).isNotNull())
    return rows.select(
        model.fact_key, *[F.col(d.source_column).alias(d.name) for d in ds],
        *[F.col(c) for c in _unique(m.column for m in ms)])


def totals(star: Star, measures: Sequence[str]) -> DataFrame:
    """The measures over the whole fact: one row, no grouping."""
    ms = [star.model.measure(n) for n in _unique(measures)]
    carried = [m for m in ms if m.hop is not None and m.hop not in star.fact_carries]
    if carried:
        raise ValueError("totals reads fact columns only; "
                         f"{[m.name for m in carried]} need a join")
    cols = _unique([star.model.fact_key] + [m.column for m in ms])
    rows = star.rows(star.model.fact, cols).select(
        *[c for m in ms for c in _partials(m, F.col(m.column), None)])
    return rows.agg(*[F.sum(p).alias(p) for p in _partial_names(ms)]).select(
        *[_final(m) for m in ms])
