"""Declared schemas of the seven movie sources and the nine star tables."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

_TYPES = {"STRING": StringType(), "BIGINT": LongType(), "INT": IntegerType(),
          "DOUBLE": DoubleType(), "BOOLEAN": BooleanType()}


def schema(ddl: str) -> StructType:
    """A StructType from ``"name TYPE, ..."``, usable before a session exists."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name.upper()], True))
    return StructType(fields)


# The normalized dumps the star is built from. Years and minutes arrive as
# text; the rating and vote measures are typed.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "movies": schema(
        "tconst STRING, titleType STRING, primaryTitle STRING, originalTitle STRING, "
        "isAdult STRING, startYear STRING, endYear STRING, runtimeMinutes STRING, "
        "averageRating DOUBLE, numVotes INT"),
    "genres": schema("genreId BIGINT, genreName STRING"),
    "movie_genres": schema("tconst STRING, genreId BIGINT"),
    "persons": schema(
        "nconst STRING, primaryName STRING, birthYear STRING, deathYear STRING"),
    "professions": schema("professionId BIGINT, profession STRING"),
    "name_professions": schema("nconst STRING, professionId BIGINT"),
    "principals": schema(
        "principalId BIGINT, tconst STRING, ordering INT, nconst STRING, job STRING, "
        "characters STRING, professionId BIGINT"),
}

SOURCE_NAMES = tuple(SOURCE_SCHEMAS)

# The star: one fact, five dimensions and three many-to-many bridges.
STAR_SCHEMAS: dict[str, StructType] = {
    "Fact_MovieData": schema(
        "factId BIGINT, movieId STRING, dateKey INT, averageRating DOUBLE, numVotes INT"),
    "DimMovie": schema(
        "movieId STRING, titleType STRING, primaryTitle STRING, originalTitle STRING, "
        "isAdult BOOLEAN, startYear INT, endYear INT, runtimeMinutes INT"),
    "DimGenre": schema("genreId BIGINT, genreName STRING"),
    "DimDate": schema("year INT, dateKey INT"),
    "DimPerson": schema(
        "personId STRING, name STRING, birthYear INT, deathYear INT"),
    "DimProfession": schema("professionId BIGINT, profession STRING"),
    "Bridge_MovieGenres": schema("movieId STRING, genreId BIGINT"),
    "Bridge_MoviePrincipals": schema(
        "principalId BIGINT, movieId STRING, ordering INT, personId STRING, job STRING, "
        "characters STRING, professionId BIGINT"),
    "Bridge_PrincipalProfessions": schema("personId STRING, professionId BIGINT"),
}

STAR_NAMES = tuple(STAR_SCHEMAS)

DIMENSION_TABLES = ("DimMovie", "DimGenre", "DimDate", "DimPerson", "DimProfession")
BRIDGE_TABLES = ("Bridge_MovieGenres", "Bridge_MoviePrincipals", "Bridge_PrincipalProfessions")
FACT_TABLES = ("Fact_MovieData",)
