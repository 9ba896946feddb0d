"""Laws the results obey over the test tables."""

import pytest
from pyspark.sql import functions as F

from starcube.operators.cube import cube
from starcube.plans import jobs
from starcube.plans.movies import analytic_star
from starcube.sources.tables import read_sources

MOVIE_DIMENSIONS = ["titleType", "primaryTitle", "originalTitle", "isAdult", "startYear",
                    "endYear", "runtimeMinutes"]


@pytest.fixture(scope="module")
def source_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def star(spark, source_dir):
    return analytic_star(read_sources(spark, source_dir))


def total(df, column="numVotes"):
    return df.agg(F.sum(column)).first()[0]


@pytest.mark.parametrize("dimension", MOVIE_DIMENSIONS)
def test_votes_are_conserved_across_movie_dimensions(star, dimension):
    movies = star.rows("Fact_MovieData", ["movieId", "numVotes"])
    assert total(cube(star, ["numVotes"], [dimension], order=None)) == total(movies)


def test_genre_votes_count_each_genre_of_a_movie(star):
    links = star.rows("Bridge_MovieGenres").join(star.rows("DimGenre", ["genreId"]), "genreId")
    per_movie = links.groupBy("movieId").agg(F.count(F.lit(1)).alias("genres"))
    expected = (star.rows("Fact_MovieData", ["movieId", "numVotes"]).join(per_movie, "movieId")
                .agg(F.sum(F.col("numVotes") * F.col("genres"))).first()[0])
    assert total(cube(star, ["numVotes"], ["genreName"], order=None)) == expected


def test_fact_ids_are_dense(spark, source_dir):
    fact = jobs.build_fact_movie_data(spark, source_dir)
    stats = fact.agg(F.min("factId"), F.max("factId"), F.countDistinct("factId"),
                     F.count(F.lit(1))).first()
    n = spark.read.parquet(f"{source_dir}/movies.parquet").count()
    assert tuple(stats) == (1, n, n, n)


def test_fact_ids_follow_a_requested_order(spark):
    from starcube.operators.keys import numbered
    from starcube.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") * 37 % 1000).alias("k"))
    out = numbered(df, "n", order_by=[F.col("k")]).collect()
    assert sorted((r.k, r.n) for r in out) == [(k, k + 1) for k in range(1000)]


def test_results_do_not_depend_on_partitioning(spark, source_dir):
    results = []
    for partitions in ("3", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            rows = jobs.cube_by_person_name(spark, source_dir).collect()
            results.append(sorted((tuple(r) for r in rows), key=repr))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert results[0] == results[1]
