"""Constraint checks of the movie star, run before anything is loaded.

Keys, references and column domains are declared here; the generic checks
live in ``starcube.operators.constraints``. Domain checks look at each value
as it came from the source, so a year written as ``90 min`` is reported
rather than silently becoming null.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions.cleaning import is_bad_flag_sql, is_bad_int_sql, is_too_long_sql
from starcube.operators.constraints import (DomainRule, domain_counts, orphan_references,
                                            primary_key_summary, primary_key_violations)
from starcube.sources.schemas import STAR_NAMES

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "Fact_MovieData": ("factId",),
    "DimMovie": ("movieId",),
    "DimGenre": ("genreId",),
    "DimDate": ("dateKey",),
    "DimPerson": ("personId",),
    "DimProfession": ("professionId",),
    "Bridge_MovieGenres": ("movieId", "genreId"),
    "Bridge_MoviePrincipals": ("principalId",),
    "Bridge_PrincipalProfessions": ("personId", "professionId"),
}


@dataclass(frozen=True)
class Reference:
    table: str
    column: str
    parent: str
    parent_column: str

    @property
    def few_values(self) -> bool:
        """Whether the parent is a code list or the year table."""
        return self.parent in ("DimGenre", "DimProfession", "DimDate")


FOREIGN_KEYS: tuple[Reference, ...] = (
    Reference("Fact_MovieData", "movieId", "DimMovie", "movieId"),
    Reference("Fact_MovieData", "dateKey", "DimDate", "dateKey"),
    Reference("Bridge_MovieGenres", "movieId", "DimMovie", "movieId"),
    Reference("Bridge_MovieGenres", "genreId", "DimGenre", "genreId"),
    Reference("Bridge_MoviePrincipals", "movieId", "DimMovie", "movieId"),
    Reference("Bridge_MoviePrincipals", "personId", "DimPerson", "personId"),
    Reference("Bridge_MoviePrincipals", "professionId", "DimProfession", "professionId"),
    Reference("Bridge_PrincipalProfessions", "personId", "DimPerson", "personId"),
    Reference("Bridge_PrincipalProfessions", "professionId", "DimProfession", "professionId"),
)

TEXT, INTEGER, FLAG = "text", "integer", "flag"


@dataclass(frozen=True)
class SourcedColumn:
    """Star column ``column`` of ``table`` comes from ``source.source_column``."""

    table: str
    column: str
    source: str
    source_column: str
    kind: str


# Columns whose source text can violate the warehouse's column types. Typed
# source columns (ids, ordering, rating, votes) and the generated DimDate and
# factId always convert, so they are not listed.
SOURCED_COLUMNS: tuple[SourcedColumn, ...] = (
    SourcedColumn("Fact_MovieData", "movieId", "movies", "tconst", TEXT),
    SourcedColumn("Fact_MovieData", "dateKey", "movies", "startYear", INTEGER),
    SourcedColumn("DimMovie", "movieId", "movies", "tconst", TEXT),
    SourcedColumn("DimMovie", "titleType", "movies", "titleType", TEXT),
    SourcedColumn("DimMovie", "primaryTitle", "movies", "primaryTitle", TEXT),
    SourcedColumn("DimMovie", "originalTitle", "movies", "originalTitle", TEXT),
    SourcedColumn("DimMovie", "isAdult", "movies", "isAdult", FLAG),
    SourcedColumn("DimMovie", "startYear", "movies", "startYear", INTEGER),
    SourcedColumn("DimMovie", "endYear", "movies", "endYear", INTEGER),
    SourcedColumn("DimMovie", "runtimeMinutes", "movies", "runtimeMinutes", INTEGER),
    SourcedColumn("DimGenre", "genreName", "genres", "genreName", TEXT),
    SourcedColumn("DimPerson", "personId", "persons", "nconst", TEXT),
    SourcedColumn("DimPerson", "name", "persons", "primaryName", TEXT),
    SourcedColumn("DimPerson", "birthYear", "persons", "birthYear", INTEGER),
    SourcedColumn("DimPerson", "deathYear", "persons", "deathYear", INTEGER),
    SourcedColumn("DimProfession", "profession", "professions", "profession", TEXT),
    SourcedColumn("Bridge_MovieGenres", "movieId", "movie_genres", "tconst", TEXT),
    SourcedColumn("Bridge_MoviePrincipals", "movieId", "principals", "tconst", TEXT),
    SourcedColumn("Bridge_MoviePrincipals", "personId", "principals", "nconst", TEXT),
    SourcedColumn("Bridge_MoviePrincipals", "job", "principals", "job", TEXT),
    SourcedColumn("Bridge_MoviePrincipals", "characters", "principals", "characters", TEXT),
    SourcedColumn("Bridge_PrincipalProfessions", "personId", "name_professions", "nconst", TEXT),
)

TOO_LONG, BAD_TYPE = "too_long", "bad_type"


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_primary_keys(tables: dict[str, DataFrame],
                       names: tuple[str, ...] = STAR_NAMES) -> DataFrame:
    """``table_name``, ``key_text``, ``rows``: each repeated key and, per
    table, the rows with a null key part (``key_text`` null)."""
    return _union([primary_key_violations(tables[n], PRIMARY_KEYS[n])
                   .select(F.lit(n).alias("table_name"), "key_text", "rows")
                   for n in names])


def check_foreign_keys(tables: dict[str, DataFrame],
                       names: tuple[str, ...] = STAR_NAMES) -> DataFrame:
    """``table_name``, ``column_name``, ``value``, ``rows``: each non-null
    reference with no parent row."""
    parts = [orphan_references(tables[r.table], r.column, tables[r.parent], r.parent_column, r.few_values)
             .select(F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
                     "value", "rows")
             for r in FOREIGN_KEYS if r.table in names]
    if not parts:
        return next(iter(tables.values())).sparkSession.createDataFrame(
            [], "table_name string, column_name string, value string, rows bigint")
    return _union(parts)


def _rule(c: SourcedColumn) -> DomainRule:
    if c.kind == TEXT:
        return DomainRule(c.table, c.column, TOO_LONG, is_too_long_sql(c.source_column))
    if c.kind == INTEGER:
        return DomainRule(c.table, c.column, BAD_TYPE, is_bad_int_sql(c.source_column))
    return DomainRule(c.table, c.column, BAD_TYPE, is_bad_flag_sql(c.source_column))


def check_column_domains(sources: dict[str, DataFrame],
                         names: tuple[str, ...] = STAR_NAMES) -> DataFrame:
    """``table_name``, ``column_name``, ``rule``, ``rows``: values too long
    for the warehouse (over 255 characters) or not converting to their
    column's type, counted over every source row.

    Each source is scanned once; its counts then serve every star table
    built from it (DimMovie and the fact both come from the titles).
    """
    wanted = [c for c in SOURCED_COLUMNS if c.table in names]
    parts = [domain_counts(sources[source], [_rule(c) for c in wanted if c.source == source])
             for source in dict.fromkeys(c.source for c in wanted)]
    if not parts:
        return next(iter(sources.values())).sparkSession.createDataFrame(
            [], "table_name string, column_name string, rule string, rows bigint")
    return _union(parts)


def violation_summary(sources: dict[str, DataFrame], tables: dict[str, DataFrame],
                      names: tuple[str, ...] = STAR_NAMES) -> DataFrame:
    """One row per star table: ``table_name``, ``row_count``,
    ``pk_violations``, ``fk_violations`` and ``domain_violations``."""
    spark = next(iter(tables.values())).sparkSession
    keys = _union([primary_key_summary(tables[n], PRIMARY_KEYS[n])
                   .select(F.lit(n).alias("table_name"), "row_count", "pk_violations")
                   for n in names])
    fk = (check_foreign_keys(tables, names).groupBy("table_name")
          .agg(F.sum("rows").cast("long").alias("fk_violations")))
    dom = (check_column_domains(sources, names).groupBy("table_name")
           .agg(F.sum("rows").cast("long").alias("domain_violations")))
    order = spark.createDataFrame(list(enumerate(names)), "position int, table_name string")
    return (F.broadcast(order).join(keys, "table_name")
            .join(fk, "table_name", "left").join(dom, "table_name", "left")
            .select("table_name", "row_count", "pk_violations",
                    F.coalesce("fk_violations", F.lit(0)).cast("long").alias("fk_violations"),
                    F.coalesce("domain_violations", F.lit(0)).cast("long")
                    .alias("domain_violations"),
                    "position")
            .orderBy("position").drop("position"))
