"""Slices, people and trends against plain Python, with skewed and odd rows.

Titles, names and roles are made up for the tests.
"""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from starcube.operators.cube import cube
from starcube.operators.slices import Between, sliced
from starcube.plans import jobs, people
from starcube.plans.movies import analytic_star, build_star, table_star
from tests.fixture_data import MOVIES, ROWS, sources
from tests.oracle import duckdb_rows
from tests.test_brute_force import generate


@pytest.fixture(scope="module")
def data():
    return generate(11)


@pytest.fixture(scope="module")
def star(spark, data):
    return analytic_star(sources(spark, data))


def test_slice_counts_each_title_once(spark):
    star = analytic_star(sources(spark))
    both = sliced(star, {"genreName": ["Drama", "Crime"]})
    rows = {r.startYear: r.titles for r in cube(both, ["titles"], ["startYear"]).collect()}
    assert rows == {2000: 2, 2001: 1}
    # Kim of m1 was born in 1950 and is a writer; Kim of m2 is a writer of unknown age.
    one = sliced(star, {"birthYear": Between(1950, 1959), "profession": ["writer"]})
    assert [r.movieId for r in one.fact.collect()] == ["m1"]
    assert sliced(star, {"year": [2001]}).fact.select("movieId").collect() == [("m3",)]
    assert sliced(star, {"endYear": [None]}).fact.count() == 0
    assert sliced(star, {"genreName": []}).fact.count() == 0
    with pytest.raises(ValueError):
        sliced(star, {"colour": ["red"]})


def test_slice_filters_at_the_scan_of_each_table(spark, tmp_path, capsys):
    tables = {}
    for name, df in build_star(sources(spark)).items():
        df.write.parquet(str(tmp_path / name))
        tables[name] = spark.read.schema(df.schema).parquet(str(tmp_path / name))
    star = sliced(table_star(tables), {"titleType": ["movie"], "birthYear": Between(1950, 1959)})
    rows = cube(star, ["titles"], ["year"])
    assert [tuple(r) for r in rows.collect()] == [(1, 2000)]
    capsys.readouterr()
    rows.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(titleType,movie)" in plan
    assert "GreaterThanOrEqual(birthYear,1950), LessThanOrEqual(birthYear,1959)" in plan
    for columns in ("movieId:string,titleType:string", "personId:string,birthYear:int", "movieId:string,personId:string"):
        assert f"ReadSchema: struct<{columns}>" in plan


@pytest.mark.parametrize("large_cast", [500, 12, 2])
def test_collaborators_with_large_casts(star, data, large_cast):
    casts = defaultdict(set)
    known = {m[0] for m in data["movies"]}, {p[0] for p in data["persons"]}
    for _, title, _, person, *_ in data["principals"]:
        if title in known[0] and person in known[1]:
            casts[title].add(person)
    shared = defaultdict(Counter)
    for cast in casts.values():
        for a in cast:
            shared[a].update(cast - {a})
    want = {(a, rank, b, n) for a, own in shared.items()
            for rank, (less, b) in enumerate(sorted((-n, b) for b, n in own.items())[:4], 1) for n in [-less]}
    found = people.frequent_collaborators(star, 4, large_cast).collect()
    assert {(r.personId, r["rank"], r.partnerId, r.sharedTitles) for r in found} == want
    assert len(found) == len(want)


def test_large_casts_are_found_without_looking_for_people(star, monkeypatch):
    plans, is_empty = [], DataFrame.isEmpty
    monkeypatch.setattr(DataFrame, "isEmpty", lambda rows: plans.append(
        rows._jdf.queryExecution().optimizedPlan().toString()) or is_empty(rows))
    people.frequent_collaborators(star)
    assert len(plans) == 1 and "Join" not in plans[0]


def test_degrees_against_a_plain_search(spark):
    # A chain of ten people, a separate pair and somebody on an unknown title.
    casts = [(f"m{i}", f"p{i}") for i in range(10)] + [(f"m{i}", f"p{i + 1}") for i in range(10)]
    casts += [("m20", "q1"), ("m20", "q2"), ("m99", "q3"), ("m3", "p9"), ("m3", "p9")]
    movies = [(f"m{i}", "movie", "A", "A", "0", "1990", "\\N", "90", 5.0, 5) for i in range(21)]
    star = analytic_star(sources(spark, {
        "movies": movies, "persons": [(p, "Kim", "\\N", "\\N") for p in sorted({p for _, p in casts})],
        "principals": [(i, m, 1, p, "\\N", "\\N", None) for i, (m, p) in enumerate(casts)]}))
    for start in (None, "p0", "q1", "nobody"):
        want = {p: None for m, p in casts if m != "m99"}
        found = {"p9" if start is None else start} & set(want)
        step = 0
        while found:
            want |= dict.fromkeys(found, step)
            near = {m for m, p in casts if p in found}
            found = {p for m, p in casts if m in near and m != "m99" and want[p] is None}
            step += 1
        assert dict(map(tuple, people.degrees_of_separation(star, start).collect())) == want


def test_careers_cut_into_ranges(spark):
    rnd = random.Random(3)
    movies = [(f"m{i}", "movie", "A", "A", "0", str(rnd.randint(1990, 1999)), "\\N", "90",
               None if i % 9 == 0 else float(i % 10), 5) for i in range(400)]
    principals = [(i, f"m{i % 400}", 1, "p1" if i % 3 else f"p{i % 50}", "\\N", "\\N", None) for i in range(900)]
    persons = [(f"p{i}", "Kim", "\\N", "\\N") for i in range(50)]
    star = analytic_star(sources(spark, {"movies": movies, "principals": principals, "persons": persons}))
    by_id = {m[0]: (int(m[5]), m[0], m[8]) for m in movies}
    want = set()
    for person in {p[3] for p in principals}:
        before = (None, None, None)
        for year, title, rating in sorted({by_id[p[1]] for p in principals if p[3] == person},
                                          key=lambda t: t[:2]):
            change = None if None in (rating, before[2]) else rating - before[2]
            want.add((person, title, before[1], before[0] and year - before[0], change))
            before = year, title, rating
    keys = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(keys, "false")  # keep all ranges, so that careers are cut
    try:
        found = people.previous_titles(star).collect()
    finally:
        spark.conf.unset(keys)
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_careers_are_not_shuffled_again_to_find_the_row_before(star, capsys):
    people.previous_titles(star).explain()
    plan = capsys.readouterr().out
    # Only the last row of each range is looked up in a window.
    assert plan.count("lag(") == 1


def test_steps_of_the_search_do_not_read_the_credits_anew(spark, monkeypatch):
    found, write = [], DataFrame.write.fget
    monkeypatch.setattr(DataFrame, "write", property(lambda rows: found.append(rows.inputFiles()) or write(rows)))
    people.degrees_of_separation(analytic_star(sources(spark, ROWS)))
    assert len(found) > 3
    # The first two writes are the credits and the person to start from.
    assert not [path for files in found[2:] for path in files if "/appearances/" in path]


def test_people_estimates(spark, data_dir):
    source_dir = f"{data_dir}/sf0.01"
    _, rows = duckdb_rows(r"""
        WITH c AS (
          SELECT DISTINCT principalId, nconst, tconst,
                 TRY_CAST(regexp_extract(startYear, '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS startYear
          FROM principals JOIN movies USING (tconst) WHERE nconst IN (SELECT nconst FROM persons)),
        g AS (SELECT DISTINCT tconst, genreName FROM movie_genres JOIN genres USING (genreId))
        SELECT CASE WHEN grouping(startYear) = 0 THEN 'genreName,startYear' ELSE 'genreName' END, genreName, startYear,
               count(*), count(DISTINCT nconst)
        FROM c JOIN g USING (tconst) GROUP BY GROUPING SETS ((genreName, startYear), (genreName))
        UNION ALL
        SELECT CASE WHEN grouping(startYear) = 0 THEN 'startYear' ELSE '' END, NULL, startYear, count(*), count(DISTINCT nconst)
        FROM c GROUP BY GROUPING SETS ((startYear), ())""", source_dir)
    want = {r[:3]: r[3:] for r in rows}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.people_by_genre_and_year(spark, source_dir).collect()}
    assert set(found) == set(want)
    for key, (credits, exact) in want.items():
        assert found[key][0] == credits
        assert abs(found[key][1] - exact) <= max(2, exact / 10), key


def test_vote_quantiles_within_stated_rank(spark, data_dir):
    source_dir = f"{data_dir}/sf0.01"
    _, rows = duckdb_rows("""
        SELECT genreName, list(numVotes) FROM (SELECT DISTINCT * FROM movies) m
        JOIN (SELECT DISTINCT tconst, genreName FROM movie_genres JOIN genres USING (genreId)) g USING (tconst)
        WHERE numVotes IS NOT NULL GROUP BY genreName""", source_dir)
    found = {r.genreName: r for r in jobs.vote_quantiles_by_genre(spark, source_dir).collect()}
    assert set(found) == {g for g, _ in rows}
    for genre, votes in rows:
        assert found[genre].titles == len(votes)
        for share, value in ((0.5, found[genre].medianVotes), (0.9, found[genre].p90Votes)):
            assert value in votes
            assert sum(v < value for v in votes) <= (share + 0.01) * len(votes)
            assert sum(v <= value for v in votes) >= (share - 0.01) * len(votes)


def test_no_role_text_fails(spark):
    texts = {'["A", "B", "A"]': ["A", "B"], '[ "say \\"hi\\"" ]': ['say "hi"'], '["\\u00e9\\n"]': ["é\n"], "[]": [],
             "[ ]": [], "\\N": [], "": [], '["A"] x': None, '["A"]]': None, '["A", 1]': None, '["A", null]': None,
             "['A']": None, '["A",]': None, '{"a": "b"}': None, '"A"': None, '["A': None, '["\\x"]': None, '[["A"]]': None,
             '["' + "x\\n" * 50_000 + '"]': ["x\n" * 50_000], "[" + '"A",' * 20_000 + '"B"]': ["A", "B"],
             "[" * 50_000: None, '["A\tB"]': None, " ": None}
    rows = [(i, "m1", 1, f"p{i}", "\\N", t, None) for i, t in enumerate(texts)]
    star = analytic_star(sources(spark, {"principals": rows + rows[:5]}))
    found = defaultdict(list)
    for r in people.roles_by_person(star).collect():
        assert r.credits == 1
        found[r.personId].append(r.role)
    for i, (text, roles) in enumerate(texts.items()):
        assert sorted(found[f"p{i}"], key=str) == sorted([None] if roles is None else roles, key=str), text[:40]
    assert people.unreadable_roles(star).count() == sum(r is None for r in texts.values())


def test_years_without_births_or_deaths(spark):
    persons = [("a", "A", "1900", "1903"), ("b", "B", "1902.0", "\\N"), ("c", "C", "1905", "1905"), ("d", "D", "1950", "1940"),
               ("e", "E", "\\N", "1990")]
    star = analytic_star(sources(spark, {"persons": persons + persons[:2]}))
    assert [tuple(r) for r in people.people_alive_by_year(star).orderBy("year").collect()] == [
        (1900, 1, 1, 0), (1901, 0, 1, 0), (1902, 1, 2, 0), (1903, 0, 2, 1), (1904, 0, 1, 0), (1905, 1, 2, 1)]


def test_deliveries_and_a_restart_give_the_whole_cube(spark, tmp_path):
    def deliver(name, rows):
        sources(spark, {"movies": rows})["movies"].coalesce(1).write.parquet(str(tmp_path / "in" / name))
        (tmp_path / "movies.parquet").mkdir(exist_ok=True)
        part, = (tmp_path / "in" / name).glob("part-*")
        (tmp_path / "movies.parquet" / f"{name}.parquet").write_bytes(part.read_bytes())

    for name in ("movie_genres", "genres"):
        sources(spark, {name: ROWS[name]})[name].write.parquet(str(tmp_path / f"{name}.parquet"))

    def run():
        return sorted(map(tuple, jobs.stream_rating_cube(spark, str(tmp_path), str(tmp_path / "out")).collect()))

    deliver("one", MOVIES[:1])
    assert run() == [("Crime", 2000, 1, 8.0, 2_000_000_000), ("Drama", 2000, 1, 8.0, 2_000_000_000)]
    deliver("two", MOVIES[:2])
    deliver("three", MOVIES)
    whole = [("Crime", 2000, 1, 8.0, 2_000_000_000), ("Crime", 2001, 1, 7.0, 10), ("Drama", 2000, 2, 8.5, 4_000_000_000)]
    assert run() == whole
    assert run() == whole


def test_files_that_arrived_together_are_one_delivery(spark, tmp_path):
    for name in ("movie_genres", "genres"):
        sources(spark, {name: ROWS[name]})[name].write.parquet(str(tmp_path / f"{name}.parquet"))
    for title in MOVIES:
        sources(spark, {"movies": [title]})["movies"].coalesce(1).write.mode("append").parquet(str(tmp_path / "movies.parquet"))
    found = jobs.stream_rating_cube(spark, str(tmp_path), str(tmp_path / "out"))
    assert sum(r.titles for r in found.collect()) == 4
    assert [p.name for p in (tmp_path / "out" / "cube").glob("version=*")] == ["version=0"]
