"""Jobs whose exact output no single statement states, checked other ways."""

import pytest
from pyspark.sql import functions as F

from starcube.plans import jobs
from tests.oracle import assert_same_rows, duckdb_rows

FACT_SQL = r"""
SELECT CASE WHEN tconst IN ('\N', 'NULL', '') THEN NULL ELSE tconst END AS movieId,
       TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS dateKey,
       averageRating, numVotes
FROM movies
"""


@pytest.fixture(scope="module")
def source_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize("job", ["build_fact_movie_data", "load_fact_movie_data"])
def test_fact_rows_and_dense_ids(spark, source_dir, job):
    fact = getattr(jobs, job)(spark, source_dir)
    assert fact.columns == ["factId", "movieId", "dateKey", "averageRating", "numVotes"]
    rows = fact.collect()
    assert sorted(r.factId for r in rows) == list(range(1, len(rows) + 1))
    _, expected = duckdb_rows(FACT_SQL, source_dir)
    assert_same_rows([tuple(r)[1:] for r in rows], expected)


def test_chart_series_matches_each_analysis(spark, source_dir):
    points = jobs.chart_series(spark, source_dir)
    by_task = {}
    for r in points.collect():
        by_task.setdefault(r.task_index, []).append((r.x, r.y, r.label))
    singles = {
        1: (jobs.rating_by_genre, "genreName", "averageRating", None),
        2: (jobs.rating_by_release_year, "startYear", "averageRating", None),
        4: (jobs.rating_by_birth_year, "birthYear", "averageRating", None),
    }
    for task, (job, x, y, _) in singles.items():
        want = [(None if r[x] is None else str(r[x]), r[y], None)
                for r in job(spark, source_dir).collect()]
        assert_same_rows(by_task[task], want)
    genre = [(str(r.x), float(r.y), r.label)
             for r in jobs.chart_series_genre_runtime(spark, source_dir).collect()]
    assert_same_rows(by_task[3], genre)
    trend = [(str(r.x), float(r.y), r.label)
             for r in jobs.chart_series_runtime_trend(spark, source_dir).collect()]
    assert_same_rows(by_task[5], trend)


def test_sql_query_agrees_with_the_cube(spark, source_dir):
    via_sql = [tuple(r) for r in jobs.sql_query(spark, source_dir, """
        WITH titles AS (SELECT movieId, averageRating, runtimeMinutes FROM DimMovie
                        JOIN Fact_MovieData USING (movieId))
        SELECT genreName, mean(averageRating), int(sum(runtimeMinutes) DIV count(runtimeMinutes))
        FROM DimGenre JOIN Bridge_MovieGenres USING (genreId) JOIN titles USING (movieId)
        GROUP BY genreName""").collect()]
    via_cube = [tuple(r) for r in jobs.runtime_vs_rating_by_genre(spark, source_dir).collect()]
    assert_same_rows(via_sql, via_cube, rel=1e-9)


def test_cube_measures_single_measure(spark, source_dir):
    out = jobs.cube_measures(spark, source_dir, dimension="isAdult", measure="numVotes")
    assert out.columns == ["numVotes", "isAdult"]
    total = out.agg(F.sum("numVotes")).first()[0]
    movies = spark.read.parquet(f"{source_dir}/movies.parquet").dropDuplicates(["tconst"])
    assert total == movies.agg(F.sum("numVotes")).first()[0]
    with pytest.raises(ValueError):
        jobs.cube_measures(spark, source_dir, dimension="colour")


@pytest.mark.parametrize("job", ["build_star", "csv_sink_star", "run_analyses"])
def test_a_rerun_replaces_the_earlier_output(spark, data_dir, tmp_path, job):
    def run():
        rows = getattr(jobs, job)(spark, f"{data_dir}/sf0.001", str(tmp_path)).collect()
        return sorted(map(str, rows)), len(list(tmp_path.rglob("part-*")))

    assert run() == run()
