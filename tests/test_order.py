"""Ordered jobs return their rows in the stated order."""

import pytest

from starcube.plans import jobs


def nulls_last_desc(v):
    return (1, 0) if v is None else (0, -v)


def nulls_first_asc(v):
    return (0, "") if v is None else (1, v)


BEST_FIRST = {
    "cube_by_genre_name": ["genreName"],
    "cube_by_start_year": ["startYear"],
    "cube_by_title_type": ["titleType"],
    "cube_measures": ["titleType"],
    "cube_by_person_name": ["name"],
    "cube_genre_by_start_year": ["genreName", "startYear"],
}


@pytest.mark.parametrize("name", sorted(BEST_FIRST))
def test_best_first(spark, data_dir, name):
    rows = getattr(jobs, name)(spark, f"{data_dir}/sf0.01").collect()
    keys = [(nulls_last_desc(r.averageRating), nulls_last_desc(r.numVotes),
             *[nulls_first_asc(r[d]) for d in BEST_FIRST[name]]) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("name,column", [("rating_by_birth_year", "birthYear"),
                                         ("runtime_rating_trend", "startYear")])
def test_by_group(spark, data_dir, name, column):
    values = [r[column] for r in getattr(jobs, name)(spark, f"{data_dir}/sf0.01").collect()]
    assert values == sorted(values) and None not in values


def test_rating_by_release_year_orders_by_rating(spark, data_dir):
    rows = jobs.rating_by_release_year(spark, f"{data_dir}/sf0.01").collect()
    keys = [(nulls_last_desc(r.averageRating), nulls_first_asc(r.startYear)) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("name", ["sort_by_measures", "sort_by_dimension", "csv_sink_result"])
def test_positions_follow_collected_order(spark, data_dir, name):
    rows = getattr(jobs, name)(spark, f"{data_dir}/sf0.01").orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
