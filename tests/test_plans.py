"""Physical plans: no Python in the hot path, no pair joins, only needed data read."""

import re

import pytest

from starcube.operators.cube import cube
from starcube.plans import jobs
from starcube.plans.movies import analytic_star
from tests.fixture_data import sources

JOBS = ["rating_by_genre", "rating_by_birth_year", "runtime_rating_trend", "cube_by_year",
        "cube_by_title_type", "cube_by_profession", "cube_name_by_profession",
        "cube_genre_by_start_year", "check_primary_keys", "check_foreign_keys",
        "check_column_domains"]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_pair_joins(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for word in FORBIDDEN:
        assert word not in text, word


def test_movie_cube_reads_only_the_titles_and_needed_columns(spark, data_dir):
    text = plan_text(jobs.cube_by_title_type(spark, f"{data_dir}/sf0.001"))
    scanned = set(re.findall(r"/(\w+)\.parquet", text))
    assert scanned == {"movies"}
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all(set(s.split(",")) <= {"tconst:string", "titleType:string",
                                                  "averageRating:double", "numVotes:int"}
                           for s in schemas)


def test_person_cube_aggregates_before_joining_people(spark, data_dir):
    df = jobs.cube_by_person_name(spark, f"{data_dir}/sf0.001")
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    # A partial sum keyed by personId sits below the join with the people.
    join_at = optimized.find("Join Inner, (personId")
    assert join_at >= 0
    assert "Aggregate [personId" in optimized[join_at:]


@pytest.mark.parametrize("name", ["check_primary_keys", "check_foreign_keys"])
def test_keys_are_dealt_before_they_are_counted(spark, data_dir, name):
    lines = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001")).splitlines()
    for at, line in enumerate(lines):
        if re.search(r"Exchange hashpartitioning\((movieId|personId|principalId|factId)#", line):
            # What a shuffle takes comes from a scan, not from a table of all keys of a file split.
            assert "HashAggregate" not in lines[at + 1], lines[at:at + 2]


def test_people_are_joined_before_genres_multiply_their_credits(spark):
    star = analytic_star(sources(spark))
    rows = cube(star, ["averageRating", "numVotes"], ["genreName", "birthYear"], order=None)
    plan = rows._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depths = [re.search(r"\w", line).start() for line in plan]
    at = next(i for i, line in enumerate(plan) if "Join Inner, (personId" in line)
    end = next((i for i in range(at + 1, len(plan)) if depths[i] <= depths[at]), len(plan))
    assert end > at + 2 and not any("genreId" in line for line in plan[at:end])
