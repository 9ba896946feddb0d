"""Key, reference and domain checks that report violations as DataFrames.

Spark tables enforce no keys, so a load checks before it writes. Each check
is one aggregation per table over nothing but the key. Rows are dealt by key
before they are counted: most keys are different, so counting them where they
are read would hold every key of a file split in memory and fold next to none.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"

_NULL_KEY = "__null_key"
_ROWS = "rows"


def dealt(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """``df`` dealt by ``key`` over as many tasks as the session has shuffle partitions.

    The number is given, as adaptive execution would otherwise merge partitions
    by their compressed size. Keys compress so well that a merged partition
    takes many times that size in memory once its keys are counted.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key)


def key_text(parts: Sequence[Column]) -> Column:
    """Key parts as text (integers in decimal) joined by ``|``."""
    return F.concat_ws(KEY_SEPARATOR, *[p.cast("string") for p in parts])


def key_groups(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows per key value; every row with a null key part falls in one group.

    Columns: the key columns (null for the null-key group), ``__null_key``
    and ``rows``.
    """
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    return (dealt(df.select(*[F.when(~has_null, F.col(k)).alias(k) for k in key],
                            has_null.alias(_NULL_KEY)), key)
            .groupBy(*key, _NULL_KEY)
            .agg(F.count(F.lit(1)).alias(_ROWS)))


def _is_violation() -> Column:
    return F.col(_NULL_KEY) | (F.col(_ROWS) >= 2)


def primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """``key_text`` and ``rows`` for each key held by two or more rows, plus
    one row with a null ``key_text`` counting the rows with a null key part."""
    groups = key_groups(df, key)
    return (groups.where(_is_violation())
            .select(F.when(~F.col(_NULL_KEY), key_text([F.col(k) for k in key]))
                    .alias("key_text"), F.col(_ROWS)))


def primary_key_summary(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: ``row_count`` and ``pk_violations``, the rows whose key has a
    null part or is shared with another row."""
    groups = key_groups(df, key)
    return groups.agg(
        F.coalesce(F.sum(_ROWS), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(_is_violation(), F.col(_ROWS))), F.lit(0))
        .cast("long").alias("pk_violations"))


def missing_parents(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                    few_values: bool = False) -> DataFrame:
    """``column`` and ``rows`` for each non-null reference in ``child.column``
    with no equal ``parent.parent_column``.

    Both sides are dealt by value and reduced to one row each where they
    meet, so the anti-join needs no further shuffle. With ``few_values``, as
    in references to a code list, rows are counted where they are read.
    """
    values = child.select(column).where(F.col(column).isNotNull())
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    if not few_values:
        values, keys = dealt(values, [column]), dealt(keys, [column])
    return (values.groupBy(column).agg(F.count(F.lit(1)).alias(_ROWS))
            .join(keys.distinct(), column, "left_anti"))


def orphan_references(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                      few_values: bool = False) -> DataFrame:
    """``missing_parents`` with the reference as text: ``value`` and ``rows``."""
    return (missing_parents(child, column, parent, parent_column, few_values)
            .select(F.col(column).cast("string").alias("value"), F.col(_ROWS)))


@dataclass(frozen=True)
class DomainRule:
    """Values of ``column_name`` in table ``table_name`` violate rule ``rule``
    where the SQL predicate ``violates`` is true."""

    table_name: str
    column_name: str
    rule: str
    violates: str


def domain_counts(df: DataFrame, rules: Sequence[DomainRule]) -> DataFrame:
    """``table_name``, ``column_name``, ``rule`` and ``rows`` violating it.

    All rules are counted in a single aggregate over ``df``; rules that
    share a predicate share its count. Rules with no violation are left out.
    """
    predicates = list(dict.fromkeys(r.violates for r in rules))
    slot = {p: f"c{i}" for i, p in enumerate(predicates)}
    counts = df.agg(*[F.expr(f"count_if({p})").alias(slot[p]) for p in predicates])
    items = ", ".join(
        f"named_struct('table_name', '{r.table_name}', 'column_name', '{r.column_name}', "
        f"'rule', '{r.rule}', 'rows', CAST({slot[r.violates]} AS BIGINT))" for r in rules)
    return (counts.selectExpr(f"inline(array({items}))")
            .where(F.col("rows") > 0))
