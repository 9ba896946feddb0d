"""Cubes over generated sources against a plain-Python computation.

The generated sources are made up for the test. One person holds a third of
all credits and one title a fifth of them; rows are repeated, references
dangle, and years and runtimes carry markers and junk text.
"""

import random
import re
from collections import defaultdict
from fractions import Fraction

import pytest

from starcube.operators.cube import cube
from starcube.plans.movies import DIMENSIONS, analytic_star
from tests.fixture_data import sources

N = "\\N"
YEAR_TEXT = re.compile(r"([+-]?[0-9]+)([.][0-9]*)?")


def parse(text):
    if text is None:
        return None
    m = YEAR_TEXT.fullmatch(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


def clean(text):
    return None if text in (N, "NULL", "") else text


def flag(text):
    return {"1": True, "0": False}.get(text)


def generate(seed=7):
    rnd = random.Random(seed)
    years = ["1990", "1991.0", "2001", N, "", "abc", "1890"]
    runtimes = ["90", "91", "120.0", N, "90 min", ""]
    movies = []
    for i in range(60):
        rating = None if i % 11 == 0 else rnd.randint(10, 100) / 10
        votes = None if rating is None else rnd.randint(5, 2_000_000_000)
        movies.append((f"tt{i:03d}", rnd.choice(["movie", "short", "Movie", " movie"]),
                       rnd.choice(["A", "B", "C", "Ä"]), rnd.choice(["A", None, "NULL"]),
                       rnd.choice(["0", "1", N, "2014"]), rnd.choice(years),
                       rnd.choice([N, "2002", "1999.0"]), rnd.choice(runtimes), rating, votes))
    movies += movies[:5]
    genres = [(g, f"G{g}") for g in range(5)]
    movie_genres = [(f"tt{rnd.randrange(64):03d}", rnd.randrange(6)) for _ in range(120)]
    movie_genres += movie_genres[:10]
    persons = [(f"nm{p:02d}", rnd.choice(["Kim", "Lee", "Park"]), rnd.choice(["1950", N, "1960.0", "x"]),
                rnd.choice([N, "2000"])) for p in range(12)]
    persons += persons[:3]
    professions = [(p, f"P{p}") for p in range(4)]
    name_professions = [(f"nm{rnd.randrange(14):02d}", rnd.randrange(5)) for _ in range(25)]
    name_professions += name_professions[:4]
    principals = []
    for k in range(300):
        person = "nm00" if k % 3 == 0 else f"nm{rnd.randrange(14):02d}"
        title = "tt007" if k % 5 == 0 else f"tt{rnd.randrange(64):03d}"
        principals.append((k, title, k % 7 + 1, person, N, N, rnd.choice([0, 1, None])))
    principals += principals[:20]
    return {"movies": movies, "genres": genres, "movie_genres": movie_genres, "persons": persons,
            "professions": professions, "principals": principals,
            "name_professions": name_professions}


def expected_cube(data, dims):
    """Both measures by ``dims``, straight from the rules: exact repeats once,
    inner joins, every bridge match counted."""
    movies = sorted(set(data["movies"]), key=repr)
    genres = {g: clean(n) for g, n in set(data["genres"])}
    links = defaultdict(list)
    for t, g in set(data["movie_genres"]):
        if g in genres:
            links[clean(t)].append(genres[g])
    people = {clean(p): (clean(n), parse(b), parse(d)) for p, n, b, d in set(data["persons"])}
    profs = {p: clean(n) for p, n in set(data["professions"])}
    careers = defaultdict(list)
    for p, pr in set(data["name_professions"]):
        if pr in profs:
            careers[clean(p)].append(profs[pr])
    credits = defaultdict(list)
    for row in set(data["principals"]):
        credits[clean(row[1])].append(clean(row[3]))
    lo_hi = [parse(m[5]) for m in data["movies"] if parse(m[5]) is not None]
    year_table = set(range(min(lo_hi) - 5, max(lo_hi) + 6))

    groups = defaultdict(lambda: [Fraction(0), 0, None])
    for m in movies:
        movie = {"movieId": clean(m[0]), "titleType": clean(m[1]), "primaryTitle": clean(m[2]),
                 "originalTitle": clean(m[3]), "isAdult": flag(m[4]), "startYear": parse(m[5]),
                 "endYear": parse(m[6]), "runtimeMinutes": parse(m[7])}
        bases = [dict(movie)]
        if "year" in dims:
            bases = [dict(b, year=b["startYear"]) for b in bases if b["startYear"] in year_table]
        if "genreName" in dims:
            bases = [dict(b, genreName=g) for b in bases for g in links.get(b["movieId"], [])]
        if {"name", "birthYear", "deathYear", "profession"} & set(dims):
            expanded = []
            for b in bases:
                for person in credits.get(b["movieId"], []):
                    with_person = [dict(b)]
                    if {"name", "birthYear", "deathYear"} & set(dims):
                        if person not in people:
                            continue
                        name, born, died = people[person]
                        with_person = [dict(b, name=name, birthYear=born, deathYear=died)]
                    if "profession" in dims:
                        with_person = [dict(w, profession=p) for w in with_person
                                       for p in careers.get(person, [])]
                    expanded += with_person
            bases = expanded
        for b in bases:
            g = groups[tuple(b[d] for d in dims)]
            if m[8] is not None:
                g[0] += Fraction(str(m[8]))
                g[1] += 1
            if m[9] is not None:
                g[2] = (g[2] or 0) + m[9]
    return {k: (float(s / n) if n else None, v) for k, (s, n, v) in groups.items()}


@pytest.fixture(scope="module")
def data():
    return generate()


@pytest.fixture(scope="module")
def star(spark, data):
    return analytic_star(sources(spark, data))


@pytest.mark.parametrize("dims", [[d] for d in DIMENSIONS]
                         + [["name", "profession"], ["genreName", "startYear"],
                            ["year", "genreName", "profession"]])
def test_cube_matches_brute_force(star, data, dims):
    got = {tuple(r[d] for d in dims): (r["averageRating"], r["numVotes"])
           for r in cube(star, ["averageRating", "numVotes"], dims, order=None).collect()}
    want = expected_cube(data, dims)
    assert set(got) == set(want)
    for key, (rating, votes) in want.items():
        assert got[key][1] == votes, key
        assert (got[key][0] is None) == (rating is None), key
        if rating is not None:
            assert got[key][0] == pytest.approx(rating, rel=1e-15), key
