"""A hand-sized set of the seven sources whose results are worked out by hand.

Titles, names and roles are made up for the tests.
"""

from starcube.sources.schemas import SOURCE_SCHEMAS

N = "\\N"

MOVIES = [
    ("m1", "movie", "Alpha", "Alpha", "0", "2000", N, "100", 8.0, 2_000_000_000),
    ("m2", "movie", "Alpha", 'Álfa, "Two"', "1", "2000", N, "101", 9.0, 2_000_000_000),
    ("m3", "short", "Gamma", "NA", "0", "2001", "2002", N, 7.0, 10),
    ("m4", "movie", "Delta", "Delta", "0", N, N, "90", 6.0, 5),
]
GENRES = [(0, "Drama"), (1, "Crime"), (2, "Western")]
MOVIE_GENRES = [("m1", 0), ("m1", 1), ("m2", 0), ("m3", 1)]
PERSONS = [("p1", "Kim", "1950", N), ("p2", "Kim", N, N), ("p3", "Lee", "1950", "2010")]
PROFESSIONS = [(0, "actor"), (1, "writer")]
PRINCIPALS = [
    (1, "m1", 1, "p1", N, '["A", "B"]', 0),
    (2, "m1", 2, "p1", "story", N, 1),
    (3, "m2", 1, "p2", N, N, 0),
    (4, "m3", 1, "p3", N, N, None),
]
NAME_PROFESSIONS = [("p1", 0), ("p1", 1), ("p2", 1)]

ROWS = {
    "movies": MOVIES, "genres": GENRES, "movie_genres": MOVIE_GENRES, "persons": PERSONS,
    "professions": PROFESSIONS, "principals": PRINCIPALS, "name_professions": NAME_PROFESSIONS,
}


def sources(spark, rows=None):
    rows = rows or ROWS
    return {name: spark.createDataFrame(rows[name], SOURCE_SCHEMAS[name]) for name in rows}
