"""Cubes and analyses over the hand-sized sources, against worked-out values."""

import pytest

from starcube.operators.cube import cube
from starcube.plans import analyses as an
from starcube.plans.movies import analytic_star, build_dim_date
from tests.fixture_data import sources


@pytest.fixture(scope="module")
def star(spark):
    return analytic_star(sources(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_year_table_pads_five_years(spark):
    years = [r.year for r in build_dim_date(sources(spark)["movies"]).collect()]
    assert years == list(range(1995, 2007))


def test_genre_counts_each_movie_fully(star):
    assert rows(cube(star, ["averageRating", "numVotes"], ["genreName"])) == [
        (8.5, 4_000_000_000, "Drama"), (7.5, 2_000_000_010, "Crime")]


def test_start_year_keeps_null_group_and_year_drops_it(star):
    assert rows(cube(star, ["averageRating", "numVotes"], ["startYear"])) == [
        (8.5, 4_000_000_000, 2000), (7.0, 10, 2001), (6.0, 5, None)]
    assert rows(cube(star, ["averageRating", "numVotes"], ["year"])) == [
        (8.5, 4_000_000_000, 2000), (7.0, 10, 2001)]


def test_adult_flag(star):
    assert rows(cube(star, ["averageRating", "numVotes"], ["isAdult"])) == [
        (9.0, 2_000_000_000, True), (7.0, 2_000_000_015, False)]


def test_namesakes_merge_and_credits_repeat(star):
    result = rows(cube(star, ["averageRating", "numVotes"], ["name"]))
    assert result[0][1:] == (6_000_000_000, "Kim") and result[0][0] == pytest.approx(25 / 3)
    assert result[1] == (7.0, 10, "Lee")


def test_profession_is_the_career_not_the_credit(star):
    result = rows(cube(star, ["averageRating", "numVotes"], ["profession"]))
    assert result[0][1:] == (6_000_000_000, "writer") and result[0][0] == pytest.approx(25 / 3)
    assert result[1] == (8.0, 4_000_000_000, "actor")


def test_name_and_profession_share_one_credit(star):
    result = rows(cube(star, ["numVotes"], ["name", "profession"], order=None))
    assert sorted(result) == [(4_000_000_000, "Kim", "actor"), (6_000_000_000, "Kim", "writer")]


def test_runtime_mean_truncates(star):
    assert sorted(rows(an.analysis(3).run(star))) == [("Crime", 7.5, 100), ("Drama", 8.5, 100)]


def test_birth_year_analysis_counts_credits(star):
    result = rows(an.analysis(4).run(star))
    assert len(result) == 1 and result[0][0] == 1950
    assert result[0][1] == pytest.approx(23 / 3)


def test_trend_filters_before_both_means(star):
    assert rows(an.analysis(5).run(star)) == [(2000, 8.5, 100)]


def test_labels_round_half_up(spark):
    from starcube.functions import two_decimals
    df = spark.createDataFrame([(8.125,), (7.0,), (None,), (6.475,)], "v double")
    assert [r[0] for r in df.select(two_decimals("v")).collect()] == ["8.13", "7.00", None, "6.48"]


def test_unknown_names_and_empty_lists_are_refused(star):
    with pytest.raises(ValueError):
        cube(star, ["averageRating"], ["colour"])
    with pytest.raises(ValueError):
        cube(star, ["popularity"], ["genreName"])
    with pytest.raises(ValueError):
        cube(star, [], ["genreName"])
    with pytest.raises(ValueError):
        cube(star, ["averageRating"], [])


def test_exact_repeats_count_once(spark):
    from tests.fixture_data import ROWS
    doubled = {name: rows_ + rows_ for name, rows_ in ROWS.items()}
    star2 = analytic_star(sources(spark, doubled))
    assert rows(cube(star2, ["averageRating", "numVotes"], ["genreName"])) == [
        (8.5, 4_000_000_000, "Drama"), (7.5, 2_000_000_010, "Crime")]
    result = rows(cube(star2, ["averageRating", "numVotes"], ["profession"]))
    assert result[0][1:] == (6_000_000_000, "writer")


def test_collation_merges_case_and_trailing_space_variants(spark):
    from tests.fixture_data import ROWS
    movies = list(ROWS["movies"])
    movies[2] = ("m3", "Movie ",) + movies[2][2:]
    star2 = analytic_star(sources(spark, dict(ROWS, movies=movies)))
    exact = rows(cube(star2, ["numVotes"], ["titleType"], order=None))
    assert sorted(exact, key=repr) == sorted([(4_000_000_005, "movie"), (10, "Movie ")], key=repr)
    merged = rows(cube(star2, ["numVotes"], ["titleType"], order=None,
                       collation="UNICODE_CI_RTRIM"))
    assert len(merged) == 1 and merged[0][0] == 4_000_000_015
