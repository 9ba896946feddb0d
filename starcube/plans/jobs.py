"""Jobs over a folder of source tables: ``job(spark, source_dir) -> DataFrame``.

Each job reads only the sources it needs from ``<source_dir>/<name>.parquet``
and returns a lazy DataFrame, except where the job's purpose is to write
something (build, sinks, loads), in which case it writes and returns what
it reports.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.operators import cube as cubes
from starcube.operators.cube import (ORDER_BY_MEASURES, cube, dimension_order, joined_rows,
                                     measure_order, totals)
from starcube.operators.keys import numbered
from starcube.operators.slices import Between, sliced
from starcube.plans import analyses as an
from starcube.plans import checks as ck
from starcube.plans import clean_load, forecasts
from starcube.plans import movies as mv
from starcube.plans import people, reports, trends
from starcube.plans import warehouse as wh
from starcube.plans.movies import FACT_MEASURES, analytic_star
from starcube.session import ensure_checkpoint_dir, scratch_path
from starcube.sources import jdbc
from starcube.sources.csv import (read_csv, read_csv_in_order, read_csv_text, write_csv,
                                  write_star_csv)
from starcube.sources.schemas import SOURCE_NAMES
from starcube.sources.sql import run_sql
from starcube.sources.tables import read_sources, write_tables
from starcube.streaming import rating_cube as rating_stream

MOVIE_SOURCES = ("movies",)
GENRE_SOURCES = ("movies", "movie_genres", "genres")
PERSON_SOURCES = ("movies", "principals", "persons")
PROFESSION_SOURCES = ("movies", "principals", "name_professions", "professions")
ANALYSIS_SOURCES = ("movies", "movie_genres", "genres", "principals", "persons")


def star_from(spark: SparkSession, source_dir: str, names: tuple[str, ...]):
    """The analytic star over the named sources (exact repeats counted once)."""
    return analytic_star(read_sources(spark, source_dir, names))


# Sources each dimension's hops read, beyond movies.
_DIMENSION_SOURCES = {
    "genreName": GENRE_SOURCES,
    "name": PERSON_SOURCES,
    "birthYear": PERSON_SOURCES,
    "deathYear": PERSON_SOURCES,
    "profession": PROFESSION_SOURCES,
}


def sources_for(dimensions) -> tuple[str, ...]:
    """The sources a cube over ``dimensions`` reads."""
    names: list[str] = ["movies"]
    for d in dimensions:
        for s in _DIMENSION_SOURCES.get(d, MOVIE_SOURCES):
            if s not in names:
                names.append(s)
    return tuple(names)


def cube_job(spark: SparkSession, source_dir: str, dimensions, measures=FACT_MEASURES,
             order: str | None = ORDER_BY_MEASURES) -> DataFrame:
    """Both fact measures by ``dimensions``, best first."""
    star = star_from(spark, source_dir, sources_for(dimensions))
    return cube(star, measures, dimensions, order=order)


# The stored analyses.

def rating_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean movie rating per genre, best first."""
    return an.analysis(1).run(star_from(spark, source_dir, GENRE_SOURCES))


def rating_by_release_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean movie rating per release year, ordered by rating."""
    return an.analysis(2).run(star_from(spark, source_dir, MOVIE_SOURCES))


def runtime_vs_rating_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating and truncated mean runtime per genre."""
    return an.analysis(3).run(star_from(spark, source_dir, GENRE_SOURCES))


def rating_by_birth_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating per known birth year of credited people, per credit."""
    return an.analysis(4).run(star_from(spark, source_dir, PERSON_SOURCES))


def runtime_rating_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating and runtime per year over titles with both known."""
    return an.analysis(5).run(star_from(spark, source_dir, MOVIE_SOURCES))


def chart_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart points of all five analyses, tagged by task."""
    return an.all_chart_points(star_from(spark, source_dir, ANALYSIS_SOURCES))


def chart_series_genre_runtime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runtime-versus-rating points per genre, labelled by genre."""
    a = an.analysis(3)
    return an.chart_points(a.run(star_from(spark, source_dir, GENRE_SOURCES)), a.chart)


def chart_series_runtime_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runtime-by-year points, labelled with the mean rating to two decimals."""
    a = an.analysis(5)
    return an.chart_points(a.run(star_from(spark, source_dir, MOVIE_SOURCES)), a.chart)


# One cube per named dimension, both measures, best first.

def cube_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return cube_job(spark, source_dir, ["year"])


def cube_by_title_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return cube_job(spark, source_dir, ["titleType"])


def cube_by_primary_title(spark: SparkSession, source_dir: str) -> DataFrame:
    return cube_job(spark, source_dir, ["primaryTitle"])


def cube_by_original_title(spark: SparkSession, source_dir: str) -> DataFrame:
    return cube_job(spark, source_dir, ["originalTitle"])


def cube_by_is_adult(spark: SparkSession, source_dir: str) -> DataFrame:
    return cube_job(spark, source_dir, ["isAdult"])


def cube_by_start_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return cube_job(spark, source_dir, ["startYear"])


def cube_by_end_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return cube_job(spark, source_dir, ["endYear"])


def cube_by_runtime_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    return cube_job(spark, source_dir, ["runtimeMinutes"])


def cube_by_genre_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return cube_job(spark, source_dir, ["genreName"])


def cube_by_person_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return cube_job(spark, source_dir, ["name"])


def cube_by_birth_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return cube_job(spark, source_dir, ["birthYear"])


def cube_by_death_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return cube_job(spark, source_dir, ["deathYear"])


def cube_by_profession(spark: SparkSession, source_dir: str) -> DataFrame:
    return cube_job(spark, source_dir, ["profession"])


def cube_genre_by_start_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two dimensions in one grouping: genre and start year."""
    return cube_job(spark, source_dir, ["genreName", "startYear"])


def cube_name_by_profession(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person name and career profession, both reached through one credit."""
    return cube_job(spark, source_dir, ["name", "profession"])


# Reports beyond a single cube.

def cube_with_subtotals(spark: SparkSession, source_dir: str,
                        dimensions=("genreName", "titleType", "startYear")) -> DataFrame:
    """Both measures for every combination of the dimensions, with all subtotals."""
    star = star_from(spark, source_dir, sources_for(dimensions))
    return cubes.cube_with_subtotals(star, FACT_MEASURES, dimensions)


def rating_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """How strongly ratings go with runtime, release year and birth year, overall and per genre."""
    return reports.rating_correlations(star_from(spark, source_dir, ANALYSIS_SOURCES))


def person_careers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles, active years, ratings, votes and main genre of each credited person."""
    return reports.person_careers(star_from(spark, source_dir, ANALYSIS_SOURCES))


def best_titles_by_genre(spark: SparkSession, source_dir: str, length: int = reports.LIST_LENGTH,
                         least_votes: int = reports.LEAST_VOTES) -> DataFrame:
    """The best-rated titles of each genre among those with enough votes."""
    return reports.best_titles_by_genre(star_from(spark, source_dir, GENRE_SOURCES), length, least_votes)


# The default slice: films that are drama or comedy with somebody born in the 1960s.
SLICE = {"titleType": ["movie"], "genreName": ["Drama", "Comedy"], "birthYear": Between(1960, 1969)}


def cube_slice(spark: SparkSession, source_dir: str, dimension: str = "startYear", filters=None) -> DataFrame:
    """Titles, ratings and votes by ``dimension`` over the titles that match all ``filters``."""
    filters = SLICE if filters is None else filters
    star = sliced(star_from(spark, source_dir, sources_for([dimension, *filters])), filters)
    return cube(star, ["titles", *FACT_MEASURES], [dimension], order="dimensions").select(
        dimension, "titles", *FACT_MEASURES)


def frequent_collaborators(spark: SparkSession, source_dir: str, length: int = people.PARTNERS) -> DataFrame:
    """The people each person shares the most titles with."""
    return people.frequent_collaborators(star_from(spark, source_dir, PERSON_SOURCES), length)


def degrees_of_separation(spark: SparkSession, source_dir: str, start: str | None = None) -> DataFrame:
    """How many shared titles separate every credited person from ``start``."""
    return people.degrees_of_separation(star_from(spark, source_dir, PERSON_SOURCES), start)


def people_by_genre_and_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits and different people per genre and year, with all subtotals."""
    return people.people_by_genre_and_year(star_from(spark, source_dir, ANALYSIS_SOURCES))


def previous_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every title in a career, the one before it."""
    return people.previous_titles(star_from(spark, source_dir, PERSON_SOURCES))


def people_alive_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """People born, alive and died in each year."""
    return people.people_alive_by_year(star_from(spark, source_dir, ("persons",)))


def roles_by_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each person played each role."""
    return people.roles_by_person(star_from(spark, source_dir, ("principals",)))


def moving_rating_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-year moving mean rating per genre."""
    return trends.moving_rating_by_genre(star_from(spark, source_dir, GENRE_SOURCES))


def expected_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rating each title's attributes suggest."""
    return forecasts.expected_ratings(star_from(spark, source_dir, GENRE_SOURCES + ("principals",)))


def vote_quantiles_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typical and high vote counts per genre."""
    return trends.vote_quantiles_by_genre(star_from(spark, source_dir, GENRE_SOURCES))


def stream_rating_cube(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ratings and votes per genre and year, brought up to date with every title file that has arrived.

    ``output_dir`` holds the stored cube and the stream's checkpoint; give the
    same folder again to take only new files.
    """
    output_dir = output_dir or scratch_path(spark, "rating-cube")
    genres = reports.title_genres(star_from(spark, source_dir, ("movie_genres", "genres"))).distinct()
    # A pattern names a folder as well as a single file, which a stream refuses by its plain path.
    movies = rating_stream.arriving_titles(spark, f"{source_dir}/{{movies}}.parquet")
    rating_stream.keep_current(rating_stream.rating_cube(movies, genres), f"{output_dir}/cube",
                               f"{output_dir}/checkpoint").awaitTermination()
    return rating_stream.current_cube(spark, f"{output_dir}/cube")


# Star builders over the raw sources: every source row kept.

def _built(spark: SparkSession, source_dir: str, source: str, builder) -> DataFrame:
    return builder(read_sources(spark, source_dir, (source,))[source])


def build_dim_movie(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "movies", mv.build_dim_movie)


def build_dim_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "genres", mv.build_dim_genre)


def build_bridge_movie_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "movie_genres", mv.build_bridge_movie_genres)


def build_dim_person(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "persons", mv.build_dim_person)


def build_dim_profession(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "professions", mv.build_dim_profession)


def build_bridge_movie_principals(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "principals", mv.build_bridge_movie_principals)


def build_bridge_principal_professions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "name_professions", mv.build_bridge_principal_professions)


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "movies", mv.build_dim_date)


def build_fact_movie_data(spark: SparkSession, source_dir: str) -> DataFrame:
    return _built(spark, source_dir, "movies", mv.build_fact_movie_data)


# The whole build: nine star tables written as Parquet.

def build_star(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the nine star tables from the seven sources and write them.

    Writes ``<output_dir>/<table>`` as Parquet, replacing earlier tables, and
    returns ``table_name`` and ``row_count`` of each written table. Without
    ``output_dir`` a fresh folder under the shared checkpoint folder is used.
    """
    output_dir = output_dir or scratch_path(spark, "star")
    tables = mv.build_star(read_sources(spark, source_dir))
    return write_tables(spark, tables, output_dir)


# Constraint checks over the star as built, every source row kept.

def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return ck.check_primary_keys(mv.build_star(read_sources(spark, source_dir)))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return ck.check_foreign_keys(mv.build_star(read_sources(spark, source_dir)))


def check_column_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return ck.check_column_domains(read_sources(spark, source_dir))


# Checked loads into a warehouse.

def fresh_warehouse(spark: SparkSession) -> wh.Warehouse:
    """An empty warehouse under the shared checkpoint folder."""
    return wh.Warehouse(spark, f"starcube_{uuid.uuid4().hex[:12]}",
                        scratch_path(spark, "warehouse"))


# Sources each single-table load reads: the table's own and its parents'.
_LOAD_SOURCES = {
    "DimMovie": ("movies",),
    "DimGenre": ("genres",),
    "DimDate": ("movies",),
    "DimPerson": ("persons",),
    "DimProfession": ("professions",),
    "Bridge_MovieGenres": ("movie_genres", "movies", "genres"),
    "Bridge_MoviePrincipals": ("principals", "movies", "persons", "professions"),
    "Bridge_PrincipalProfessions": ("name_professions", "persons", "professions"),
    "Fact_MovieData": ("movies",),
}


def load_one(spark: SparkSession, source_dir: str, table: str,
             warehouse: wh.Warehouse | None = None) -> DataFrame:
    sources = read_sources(spark, source_dir, _LOAD_SOURCES[table])
    return wh.load_table(spark, warehouse or fresh_warehouse(spark), sources, table)


def load_dim_movie(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_one(spark, source_dir, "DimMovie")


def load_dim_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_one(spark, source_dir, "DimGenre")


def load_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_one(spark, source_dir, "DimDate")


def load_dim_person(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_one(spark, source_dir, "DimPerson")


def load_dim_profession(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_one(spark, source_dir, "DimProfession")


def load_bridge_movie_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_one(spark, source_dir, "Bridge_MovieGenres")


def load_bridge_movie_principals(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_one(spark, source_dir, "Bridge_MoviePrincipals")


def load_bridge_principal_professions(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_one(spark, source_dir, "Bridge_PrincipalProfessions")


def load_fact_movie_data(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_one(spark, source_dir, "Fact_MovieData")


def load_warehouse(spark: SparkSession, source_dir: str,
                   warehouse: wh.Warehouse | None = None) -> DataFrame:
    """Check all nine tables, load them only if everything passes."""
    return wh.load_warehouse(spark, warehouse or fresh_warehouse(spark),
                             read_sources(spark, source_dir))


def load_clean_warehouse(spark: SparkSession, source_dir: str,
                         warehouse: wh.Warehouse | None = None) -> DataFrame:
    """Load every sound row of dirty sources and set the rest aside with reasons."""
    return clean_load.load_clean_warehouse(spark, warehouse or fresh_warehouse(spark),
                                           read_sources(spark, source_dir))


def rebuild_warehouse(spark: SparkSession, source_dir: str,
                      warehouse: wh.Warehouse | None = None, drop: bool = False) -> DataFrame:
    """Drop the warehouse's tables and load afresh; refused without ``drop=True``."""
    return wh.rebuild_warehouse(spark, warehouse or fresh_warehouse(spark),
                                read_sources(spark, source_dir), drop=drop)


# Sinks and SQL.

def csv_sink_star(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the nine star tables as header CSV folders (missing values as
    ``NULL``) and return the DimMovie folder read back as text."""
    output_dir = output_dir or scratch_path(spark, "star-csv")
    write_star_csv(mv.build_star(read_sources(spark, source_dir)), output_dir)
    return read_csv_text(spark, f"{output_dir}/DimMovie")


def csv_sink_result(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save the mean rating per genre as one header CSV in result order and
    read it back with each row's position."""
    output_dir = output_dir or scratch_path(spark, "result-csv")
    ensure_checkpoint_dir(spark)
    result = rating_by_genre(spark, source_dir)
    path = f"{output_dir}/rating_by_genre"
    write_csv(result, path, single_file=True, order_by=measure_order(["averageRating"], ["genreName"]))
    return read_csv_in_order(spark, path, result.schema)


def sql_query(spark: SparkSession, source_dir: str, query: str = an.DECADE_VOTES_SQL) -> DataFrame:
    """Run SQL over the star tables registered as views by name."""
    star = star_from(spark, source_dir, SOURCE_NAMES)
    return run_sql(spark, mv.star_views(star), query)


def run_analyses(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                 tasks=None) -> DataFrame:
    """Run the chosen stored analyses (all by default) over one shared star,
    saving each result and its chart points as CSV."""
    output_dir = output_dir or scratch_path(spark, "analyses")
    return an.run_analyses(spark, star_from(spark, source_dir, ANALYSIS_SOURCES),
                           output_dir, tasks)


def cube_measures(spark: SparkSession, source_dir: str, dimension: str = "titleType",
                  measure: str = "both", output_dir: str | None = None) -> DataFrame:
    """The command-line cube: ``measure`` (``averageRating``, ``numVotes`` or
    ``both``) by one named dimension, best first, saved as CSV and read back."""
    output_dir = output_dir or scratch_path(spark, "cube")
    measures = list(mv.FACT_MEASURES) if measure == "both" else [measure]
    if dimension not in mv.DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension!r}; choose from {mv.DIMENSIONS}")
    result = cube_job(spark, source_dir, [dimension], measures)
    path = f"{output_dir}/cube_{dimension}"
    write_csv(result, path)
    return read_csv(spark, path, result.schema).orderBy(*measure_order(measures, [dimension]))


def cube_multi_dim(spark: SparkSession, source_dir: str,
                   dimensions=("titleType", "genreName", "birthYear")) -> DataFrame:
    """Both measures over several named dimensions, each hop joined once."""
    return cube_job(spark, source_dir, list(dimensions))


# External relational databases.

def jdbc_sink(spark: SparkSession, source_dir: str, url: str, table: str = "DimMovie",
              properties: dict[str, str] | None = None) -> DataFrame:
    """Append DimMovie built from the titles to a database table, creating it
    if absent, and return the table as read back."""
    dim = mv.build_dim_movie(read_sources(spark, source_dir, MOVIE_SOURCES)["movies"])
    jdbc.append_table(dim, url, table, properties or {})
    return jdbc.read_table(spark, url, table, properties or {})


def jdbc_source(spark: SparkSession, url: str, table: str = "Fact_MovieData",
                properties: dict[str, str] | None = None,
                num_partitions: int | None = None) -> DataFrame:
    """Read the rating fact from a database table in parallel ranges of factId."""
    return jdbc.read_table(spark, url, table, properties or {}, partition_column="factId",
                           num_partitions=num_partitions)


# Operator-level views: the joins, single measures, sorts and keys that the
# cubes and builds are made of.

def year_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest start year over every title row."""
    return mv.year_bounds(read_sources(spark, source_dir, MOVIE_SOURCES)["movies"])


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rating fact numbered 1..N in title-id order."""
    ensure_checkpoint_dir(spark)
    return mv.numbered_titles(read_sources(spark, source_dir, MOVIE_SOURCES)["movies"])


def _joined(spark: SparkSession, source_dir: str, dimensions, measures=FACT_MEASURES,
            require=()) -> DataFrame:
    star = star_from(spark, source_dir, sources_for(dimensions))
    return joined_rows(star, dimensions, measures, require)


def join_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each title's measures with its year from the year table."""
    return _joined(spark, source_dir, ["year"])


def join_movie(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each title's measures with its movie attributes."""
    return _joined(spark, source_dir, [d for d in mv.DIMENSIONS if mv.MOVIE_MODEL.dimension(d).hop == "movie"])


def join_genre_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per title and genre."""
    return _joined(spark, source_dir, ["genreName"])


def join_person_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per credit, with the credited person's attributes."""
    return _joined(spark, source_dir, ["name", "birthYear", "deathYear"])


def join_profession_bridges(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per credit and career profession of the credited person."""
    return _joined(spark, source_dir, ["profession"])


def join_movie_genre_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie attributes by genre: one row per title and genre with its runtime."""
    return _joined(spark, source_dir, ["genreName", "runtimeMinutes"])


def measure_avg_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating over all titles."""
    return totals(star_from(spark, source_dir, MOVIE_SOURCES), ["averageRating"])


def measure_sum_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total votes over all titles."""
    return totals(star_from(spark, source_dir, MOVIE_SOURCES), ["numVotes"])


def measure_avg_runtime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Truncated mean runtime over all titles."""
    return totals(star_from(spark, source_dir, MOVIE_SOURCES), ["averageRuntime"])


def sort_by_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genres best first, with each row's 1-based ``position``."""
    ensure_checkpoint_dir(spark)
    result = cube_job(spark, source_dir, ["genreName"], order=None)
    return numbered(result, "position", order_by=measure_order(list(FACT_MEASURES), ["genreName"])) \
        .select(F.col("position").cast("int").alias("position"), *result.columns)


def sort_by_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Birth years ascending with their mean rating, with each row's ``position``."""
    ensure_checkpoint_dir(spark)
    result = an.analysis(4).run(star_from(spark, source_dir, PERSON_SOURCES))
    return numbered(result, "position", order_by=dimension_order(["birthYear"])) \
        .select(F.col("position").cast("int").alias("position"), *result.columns)
