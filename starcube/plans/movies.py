"""The movie-ratings star: model, table builders and the analytic star.

Seven normalized sources become one fact, five dimensions and three
bridges::

    Fact_MovieData -dateKey-  DimDate
                   -movieId-  DimMovie
                   -movieId-< Bridge_MovieGenres -genreId- DimGenre
                   -movieId-< Bridge_MoviePrincipals -personId- DimPerson
                                                     -personId-< Bridge_PrincipalProfessions
                                                                 -professionId- DimProfession

Each builder is a row-wise projection (no shuffle) that renames natural
keys, turns missing-value markers into nulls and parses year and minute
text. Builders keep every source row, repeats and orphans included; the
constraint checks report those. The analytic star used by the cubes and
analyses counts each exact repeated source row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions import clean_text, parse_flag, parse_int
from starcube.model import COUNT, MEAN, SUM, TRUNCATED_MEAN, Dimension, Hop, Measure, Star, StarModel
from starcube.operators.keys import numbered
from starcube.sources.schemas import STAR_SCHEMAS

# Years added before the earliest and after the latest start year in DimDate.
YEAR_PADDING = 5

# Fractional digits kept when ratings are summed exactly for their mean.
RATING_SCALE = 10

MOVIE_MODEL = StarModel(
    fact="Fact_MovieData",
    fact_key="movieId",
    hops=(
        Hop("date", "DimDate", "dateKey"),
        Hop("movie", "DimMovie", "movieId"),
        Hop("movie_genres", "Bridge_MovieGenres", "movieId", unique=False),
        Hop("genre", "DimGenre", "genreId", parent="movie_genres", small=True),
        Hop("credits", "Bridge_MoviePrincipals", "movieId", unique=False),
        Hop("person", "DimPerson", "personId", parent="credits"),
        Hop("careers", "Bridge_PrincipalProfessions", "personId", parent="credits",
            unique=False),
        Hop("profession", "DimProfession", "professionId", parent="careers", small=True),
    ),
    dimensions=(
        Dimension("year", "date"),
        Dimension("titleType", "movie"),
        Dimension("primaryTitle", "movie"),
        Dimension("originalTitle", "movie"),
        Dimension("isAdult", "movie"),
        Dimension("startYear", "movie"),
        Dimension("endYear", "movie"),
        Dimension("runtimeMinutes", "movie"),
        Dimension("genreName", "genre"),
        Dimension("name", "person"),
        Dimension("birthYear", "person"),
        Dimension("deathYear", "person"),
        Dimension("profession", "profession"),
    ),
    measures=(
        Measure("averageRating", "averageRating", MEAN, exact_scale=RATING_SCALE),
        Measure("numVotes", "numVotes", SUM),
        Measure("titles", "movieId", COUNT),
        Measure("averageRuntime", "runtimeMinutes", TRUNCATED_MEAN, hop="movie"),
    ),
)

# The two fact measures a cube can ask for; "both" selects them in this order.
FACT_MEASURES = ("averageRating", "numVotes")

# Dimension names in the order callers see them.
DIMENSIONS = tuple(d.name for d in MOVIE_MODEL.dimensions)


# Star table -> its columns as expressions over one source row. The fact's
# surrogate key is added when its rows are numbered; DimDate is generated.
_COLUMNS = {
    "Fact_MovieData": lambda: [
        clean_text("tconst").alias("movieId"),
        parse_int("startYear").alias("dateKey"),
        "averageRating",
        "numVotes",
    ],
    "DimMovie": lambda: [
        clean_text("tconst").alias("movieId"),
        clean_text("titleType").alias("titleType"),
        clean_text("primaryTitle").alias("primaryTitle"),
        clean_text("originalTitle").alias("originalTitle"),
        parse_flag("isAdult").alias("isAdult"),
        parse_int("startYear").alias("startYear"),
        parse_int("endYear").alias("endYear"),
        parse_int("runtimeMinutes").alias("runtimeMinutes"),
    ],
    "DimGenre": lambda: ["genreId", clean_text("genreName").alias("genreName")],
    "DimPerson": lambda: [
        clean_text("nconst").alias("personId"),
        clean_text("primaryName").alias("name"),
        parse_int("birthYear").alias("birthYear"),
        parse_int("deathYear").alias("deathYear"),
    ],
    "DimProfession": lambda: ["professionId", clean_text("profession").alias("profession")],
    "Bridge_MovieGenres": lambda: [clean_text("tconst").alias("movieId"), "genreId"],
    "Bridge_MoviePrincipals": lambda: [
        "principalId",
        clean_text("tconst").alias("movieId"),
        "ordering",
        clean_text("nconst").alias("personId"),
        clean_text("job").alias("job"),
        clean_text("characters").alias("characters"),
        "professionId",
    ],
    "Bridge_PrincipalProfessions": lambda: [clean_text("nconst").alias("personId"), "professionId"],
}


def star_columns(table: str) -> list:
    """The columns of star table ``table`` over the columns of its source."""
    return _COLUMNS[table]()


def build_dim_movie(movies: DataFrame) -> DataFrame:
    """DimMovie: one row per title row, typed attributes, measures left out."""
    return movies.select(*star_columns("DimMovie"))


def build_dim_genre(genres: DataFrame) -> DataFrame:
    """DimGenre: the genre list as is, missing markers made null."""
    return genres.select(*star_columns("DimGenre"))


def build_bridge_movie_genres(movie_genres: DataFrame) -> DataFrame:
    """Bridge_MovieGenres: title-genre links with the title key renamed."""
    return movie_genres.select(*star_columns("Bridge_MovieGenres"))


def build_dim_person(persons: DataFrame) -> DataFrame:
    """DimPerson: people with renamed key and name and integer years."""
    return persons.select(*star_columns("DimPerson"))


def build_dim_profession(professions: DataFrame) -> DataFrame:
    """DimProfession: the profession list as is, missing markers made null."""
    return professions.select(*star_columns("DimProfession"))


def build_bridge_movie_principals(principals: DataFrame) -> DataFrame:
    """Bridge_MoviePrincipals: credits with both natural keys renamed."""
    return principals.select(*star_columns("Bridge_MoviePrincipals"))


def build_bridge_principal_professions(name_professions: DataFrame) -> DataFrame:
    """Bridge_PrincipalProfessions: a person's career professions."""
    return name_professions.select(*star_columns("Bridge_PrincipalProfessions"))


def year_bounds(movies: DataFrame) -> DataFrame:
    """One row: the smallest and largest parsed start year (nulls if none)."""
    year = parse_int("startYear")
    return movies.agg(F.min(year).alias("lo"), F.max(year).alias("hi"))


def build_dim_date(movies: DataFrame, padding: int = YEAR_PADDING) -> DataFrame:
    """DimDate: every year from the earliest start year minus ``padding`` to
    the latest plus ``padding``, with ``dateKey`` equal to the year.

    The two bounds come from one distributed aggregate (two numbers reach
    Spark's driver); the years are then generated with ``spark.range``, spread
    over tasks, so the planner knows the table's exact size when it decides
    whether to broadcast it. No year gives no rows.
    """
    bounds = year_bounds(movies).first()
    spark = movies.sparkSession
    if bounds.lo is None:
        return spark.createDataFrame([], STAR_SCHEMAS["DimDate"])
    lo, hi = bounds.lo - padding, bounds.hi + padding
    years = spark.range(lo, hi + 1, numPartitions=max(1, min(spark.sparkContext.defaultParallelism,
                                                               (hi - lo) // 100_000 + 1)))
    year = F.col("id").cast("int")
    return years.select(year.alias("year"), year.alias("dateKey"))


def numbered_titles(movies: DataFrame) -> DataFrame:
    """The fact's rows numbered 1..N in title-id order: ``factId``,
    ``movieId``, ``dateKey``, ``averageRating``, ``numVotes``.

    The rows are range partitioned and sorted by title id first, so the
    numbers are reproducible; ``build_fact_movie_data`` numbers in scan order
    and needs no sort.
    """
    fact = numbered(fact_rows(movies), "factId", order_by=[F.col("movieId").asc_nulls_first()])
    return fact.select("factId", "movieId", "dateKey", "averageRating", "numVotes")


def fact_rows(movies: DataFrame) -> DataFrame:
    """The fact's columns without the surrogate key."""
    return movies.select(*star_columns("Fact_MovieData"))


def build_fact_movie_data(movies: DataFrame) -> DataFrame:
    """Fact_MovieData: one row per title row, numbered 1..N by ``factId``."""
    fact = numbered(fact_rows(movies), "factId")
    return fact.select("factId", "movieId", "dateKey", "averageRating", "numVotes")


# Star table -> (source it is built from, builder).
BUILDERS = {
    "Fact_MovieData": ("movies", build_fact_movie_data),
    "DimMovie": ("movies", build_dim_movie),
    "DimGenre": ("genres", build_dim_genre),
    "DimDate": ("movies", build_dim_date),
    "DimPerson": ("persons", build_dim_person),
    "DimProfession": ("professions", build_dim_profession),
    "Bridge_MovieGenres": ("movie_genres", build_bridge_movie_genres),
    "Bridge_MoviePrincipals": ("principals", build_bridge_movie_principals),
    "Bridge_PrincipalProfessions": ("name_professions", build_bridge_principal_professions),
}


def build_star(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The star tables whose sources are given, as lazy plans keyed by name.

    With all seven sources this is the whole star: one fact, five
    dimensions and three bridges.
    """
    return {name: builder(sources[source])
            for name, (source, builder) in BUILDERS.items() if source in sources}


def analytic_star(sources: dict[str, DataFrame]) -> Star:
    """The star the cubes and analyses read, with exact repeated rows once.

    A repeated title, person or credit row is a copy of an earlier row with
    the same key; the link tables and code lists have no such key and are
    compared on whole rows. Repeats are dropped when a query
    reads a table, over the key plus the columns it uses (see
    ``Star.rows``), so Spark reads only those columns and removes the copies
    with a hash aggregate whose map side already folds them. The fact
    carries the DimMovie attributes of the same title row, so movie
    dimensions need no self-join.
    """
    tables: dict[str, DataFrame] = {}
    copies: dict[str, tuple[str, ...]] = {}
    movies = sources.get("movies")
    if movies is not None:
        wide = movies.select(*star_columns("DimMovie"), parse_int("startYear").alias("dateKey"),
                             "averageRating", "numVotes")
        tables["Fact_MovieData"] = wide
        tables["DimMovie"] = wide.select(*STAR_SCHEMAS["DimMovie"].fieldNames())
        tables["DimDate"] = lambda: build_dim_date(movies)
        copies["Fact_MovieData"] = copies["DimMovie"] = ("movieId",)
    if "genres" in sources:
        tables["DimGenre"] = build_dim_genre(sources["genres"])
        copies["DimGenre"] = ()
    if "movie_genres" in sources:
        tables["Bridge_MovieGenres"] = build_bridge_movie_genres(sources["movie_genres"])
        copies["Bridge_MovieGenres"] = ()
    if "persons" in sources:
        tables["DimPerson"] = build_dim_person(sources["persons"])
        copies["DimPerson"] = ("personId",)
    if "professions" in sources:
        tables["DimProfession"] = build_dim_profession(sources["professions"])
        copies["DimProfession"] = ()
    if "principals" in sources:
        tables["Bridge_MoviePrincipals"] = build_bridge_movie_principals(sources["principals"])
        copies["Bridge_MoviePrincipals"] = ("principalId",)
    if "name_professions" in sources:
        tables["Bridge_PrincipalProfessions"] = (
            build_bridge_principal_professions(sources["name_professions"]))
        copies["Bridge_PrincipalProfessions"] = ()
    return Star(MOVIE_MODEL, tables, fact_carries=frozenset({"movie"}), copies=copies)


def table_star(tables: dict[str, DataFrame]) -> Star:
    """A star over separate star tables, such as those of a loaded warehouse.

    Each table is taken as it is (a loaded warehouse holds each key once),
    and movie attributes are joined from DimMovie.
    """
    return Star(MOVIE_MODEL, dict(tables))


def star_views(star: Star) -> dict[str, DataFrame]:
    """The star's tables with exactly their star columns and each row once,
    for SQL.

    Copies are told by a table's key where it has one, so a query reads only
    the columns it names and that key.
    """
    views = {}
    for name in star.tables:
        cols = [c for c in STAR_SCHEMAS[name].fieldNames() if c in star.table(name).columns]
        key = star.copies.get(name)
        views[name] = (star.table(name).select(*cols).dropDuplicates(list(key)) if key
                       else star.rows(name, cols))
    return views
