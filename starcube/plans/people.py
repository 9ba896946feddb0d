"""Reports about the people behind the titles: partners, careers, roles, populations.

One person may hold a large share of all credits. No report here gathers a
person's rows in one task: they are aggregated, ranked or cut into ranges
before they meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcube.model import Star
from starcube.operators.constraints import dealt
from starcube.plans.reports import title_genres
from starcube.session import scratch_path

PARTNERS = 10
# A title with more people than this is not paired person by person.
LARGE_CAST = 500

# Precision of the distinct-count sketches: 2^12 registers, about 1.6% standard error.
SKETCH_BITS = 12

# A JSON list that holds only strings. All repeats are possessive, so long texts need no deep recursion.
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4}))*+"'
ROLE_LIST = rf"^[ \t\r\n]*+\[[ \t\r\n]*+(?:{_STRING}[ \t\r\n]*+(?:,[ \t\r\n]*+{_STRING}[ \t\r\n]*+)*+)?+\][ \t\r\n]*+\z"


def appearances(star: Star) -> DataFrame:
    """``personId`` and ``movieId`` of every person credited on a title, once, both known to the star."""
    credits = star.table("Bridge_MoviePrincipals").select("personId", "movieId").distinct()
    return (credits.join(star.table("DimPerson").select("personId"), "personId", "left_semi")
            .join(star.table("Fact_MovieData").select("movieId"), "movieId", "left_semi"))


def _best(partners: DataFrame, by: str, length: int) -> DataFrame:
    """The first ``length`` partners of each ``by``, ranked.

    Spark drops what a task ranks lower before the shuffle, so somebody with
    millions of partners sends a few rows per task.
    """
    order = Window.partitionBy(by).orderBy(F.desc("sharedTitles"), "partnerId")
    return partners.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length)


def _shared_in_small(small: DataFrame) -> DataFrame:
    """Both directions of every pair of people with a title in common, and how many they share."""
    a, b = (small.select("movieId", F.col("personId").alias(n)) for n in ("a", "b"))
    pairs = a.join(b, "movieId").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("sharedTitles"))
    return pairs.select("sharedTitles", F.explode(F.expr(
        "array(struct(a AS personId, b AS partnerId), struct(b AS personId, a AS partnerId))")).alias("p")
        ).select("p.*", "sharedTitles")


def _with_large(found: DataFrame, large: DataFrame, length: int) -> DataFrame:
    """Partners from small titles joined by those from ``large`` ones, without pairing a large cast.

    People who share the same set of large titles are alike to everybody
    else. For each set the first ``length`` people of all sets are enough:
    whoever ranks lower has that many partners ahead of them. One more is
    kept, as a person may head the list of their own set.
    """
    sets = large.groupBy("personId").agg(F.array_sort(F.collect_set("movieId")).alias("large"))
    kinds = sets.select("large").distinct().select("large", F.explode("large").alias("movieId"))
    overlap = (kinds.join(kinds.withColumnRenamed("large", "other"), "movieId")
               .groupBy("large", "other").agg(F.count(F.lit(1)).alias("sharedTitles")))
    first = Window.partitionBy("other").orderBy("partnerId")
    heads = (sets.select(F.col("large").alias("other"), F.col("personId").alias("partnerId"))
             .withColumn("place", F.row_number().over(first)).where(F.col("place") <= length + 1).drop("place"))
    alike = _best(overlap.join(heads, "other"), "large", length + 1).select("large", "partnerId", "sharedTitles")
    from_large = sets.join(alike, "large").where("personId <> partnerId").select("personId", "partnerId", "sharedTitles")
    theirs = sets.select(F.col("personId").alias("partnerId"), F.col("large").alias("theirs"))
    both = F.coalesce(F.size(F.array_intersect("large", "theirs")), F.lit(0))
    found = (found.join(sets, "personId", "left").join(theirs, "partnerId", "left")
             .select("personId", "partnerId", (F.col("sharedTitles") + F.when(
                 F.col("large").isNotNull() & F.col("theirs").isNotNull(), both).otherwise(0)).alias("sharedTitles")))
    return (found.unionByName(from_large).groupBy("personId", "partnerId")
            .agg(F.max("sharedTitles").alias("sharedTitles")))


def frequent_collaborators(star: Star, length: int = PARTNERS, large_cast: int = LARGE_CAST) -> DataFrame:
    """The ``length`` people each person shares the most titles with.

    A title counts once for two people however often it credits them. Ties go
    to the smaller partner id. People are paired title by title; titles with
    over ``large_cast`` people are compared by their sets of people instead,
    with the same result, so no cast is multiplied by itself. Which these are
    is told from the number of credits, without looking for their people first.
    """
    seen = appearances(star)
    large = (star.table("Bridge_MoviePrincipals").groupBy("movieId").count()
             .where(F.col("count") > large_cast).select("movieId"))
    if large.isEmpty():
        partners = _shared_in_small(seen)
    else:
        partners = _with_large(_shared_in_small(seen.join(large, "movieId", "left_anti")),
                               seen.join(large, "movieId", "left_semi"), length)
    names = star.rows("DimPerson", ["personId", "name"]).select(
        F.col("personId").alias("partnerId"), F.col("name").alias("partnerName"))
    return _best(partners, "personId", length).join(names, "partnerId").select(
        "personId", "rank", "partnerId", "partnerName", "sharedTitles")


def degrees_of_separation(star: Star, start: str | None = None) -> DataFrame:
    """The fewest shared titles that lead from ``start`` to every credited person; null without a chain.

    ``start`` is a person's id, by default the one with the most titles (the
    first by id in a tie). The search goes from people to their titles and on
    to the people of those, one step for all at a time; no step pairs people,
    and each looks only at titles and people not reached before. Credits are
    dealt once by person and once by title and stay so on disk; a step moves
    only what it newly reaches. Steps are written to the shared scratch folder.
    """
    spark, root = star.fact.sparkSession, scratch_path(star.fact.sparkSession, "degrees")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    seen = kept(appearances(star), "appearances")
    if start is None:
        first = seen.groupBy("personId").count().orderBy(F.desc("count"), "personId").first()
        start = first.personId if first else ""
    people = kept(seen.where(F.col("personId") == start).select("personId", F.lit(0).alias("degrees")).distinct(), "people-0")
    by_person, by_title = (dealt(seen, [key]).persist(StorageLevel.DISK_ONLY) for key in ("personId", "movieId"))
    reached, titles, step = people, None, 0
    while not people.isEmpty():
        step += 1
        new = by_person.join(people, "personId", "left_semi").select("movieId").distinct()
        new = kept(new if titles is None else new.join(titles, "movieId", "left_anti"), f"titles-{step}")
        titles = new if titles is None else titles.union(new)
        people = kept(by_title.join(new, "movieId", "left_semi").select("personId").distinct()
                      .join(reached, "personId", "left_anti").withColumn("degrees", F.lit(step)), f"people-{step}")
        reached = reached.union(people)
    by_person.unpersist()
    by_title.unpersist()
    return seen.select("personId").distinct().join(reached, "personId", "left")


def people_by_genre_and_year(star: Star, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Credits and different people per genre and start year, with all subtotals.

    ``people`` is estimated with sketches of ``2^sketch_bits`` registers. The
    sketches of single years are merged into those of the subtotals, so
    people are looked at once per family of levels and somebody active in
    several years counts once. ``credits`` is exact.
    """
    credits = star.rows("Bridge_MoviePrincipals", ["principalId", "movieId", "personId"]).join(
        star.table("DimPerson").select("personId"), "personId", "left_semi").join(
        star.rows("Fact_MovieData", ["movieId", "startYear"]), "movieId")
    by_genre = credits.join(title_genres(star).distinct(), "movieId")

    def cells(rows: DataFrame, *by: str) -> DataFrame:
        return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("credits"),
                                     F.hll_sketch_agg("personId", F.lit(sketch_bits)).alias("people"))

    def level(fine: DataFrame, *by: str) -> DataFrame:
        columns = [F.col(c) if c in by else F.lit(None).cast(t).alias(c)
                   for c, t in (("genreName", "string"), ("startYear", "int"))]
        return (fine.groupBy(*by).agg(F.sum("credits").alias("credits"),
                                      F.hll_sketch_estimate(F.hll_union_agg("people")).alias("people"))
                .where("credits > 0").select(F.lit(",".join(by)).alias("level"), *columns, "credits", "people"))

    years, genres = cells(credits, "startYear"), cells(by_genre, "genreName", "startYear")
    return reduce(DataFrame.unionByName, [level(genres, "genreName", "startYear"), level(genres, "genreName"),
                                          level(years, "startYear"), level(years)])


def previous_titles(star: Star) -> DataFrame:
    """For each person and dated title, the title before it, the years between and the change of rating.

    Titles follow each other by start year, then by id. All careers together
    are sorted into ranges of even size, which may cut through a long career.
    Inside a range the row before is the title before; a range's first row
    gets it from the last row of the range before, one row per range.
    """
    def with_row_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if batch.num_rows:
                rows = pa.StructArray.from_arrays(batch.columns, names=batch.schema.names)
                last = pa.nulls(1, rows.type) if last is None else last
                before = pa.concat_arrays([last, rows.slice(0, len(rows) - 1)])
                last = rows.slice(len(rows) - 1)
                yield pa.RecordBatch.from_arrays([rows, before], names=["title", "before"])

    titles = star.rows("Fact_MovieData", ["movieId", "startYear", "averageRating"]).where("startYear IS NOT NULL")
    order = ["personId", "startYear", "movieId"]
    careers = (appearances(star).join(titles, "movieId").select(*order, "averageRating")
               .repartitionByRange(*order).sortWithinPartitions(*order))
    row = careers.schema.simpleString()
    # Written once, as the ranges must not move between the two reads.
    paired = (careers.mapInArrow(with_row_before, f"title {row}, before {row}")
              .select("title.*", "before", F.spark_partition_id().alias("part")))
    path = scratch_path(star.fact.sparkSession, "careers")
    paired.write.parquet(path)
    paired = star.fact.sparkSession.read.schema(paired.schema).parquet(path)

    last = paired.groupBy("part").agg(F.max(F.struct(*order, "averageRating")).alias("last"))
    carried = last.select("part", F.lag("last").over(Window.orderBy("part")).alias("carried"))
    found = paired.join(F.broadcast(carried), "part").withColumn("before", F.coalesce("before", "carried"))

    def if_same(value: Column) -> Column:
        return F.when(F.col("before.personId") == F.col("personId"), value)

    return found.select("personId", "movieId", if_same(F.col("before.movieId")).alias("previousMovieId"),
                        if_same(F.col("startYear") - F.col("before.startYear")).alias("yearsSince"),
                        if_same(F.col("averageRating") - F.col("before.averageRating")).alias("ratingChange"))


def people_alive_by_year(star: Star) -> DataFrame:
    """How many people were born, alive and died in each calendar year.

    People with a known birth year take part unless they die before it.
    Births and deaths are counted per year and swept in order, so the work
    grows with people plus years. Years without either are filled in from the
    year before.
    """
    people = (star.rows("DimPerson", ["personId", "birthYear", "deathYear"])
              .where("birthYear IS NOT NULL AND (deathYear IS NULL OR deathYear >= birthYear)"))
    events = (people.groupBy("birthYear", "deathYear").agg(F.count(F.lit(1)).alias("people"))
              .selectExpr("stack(2, birthYear, people, 0L, deathYear, 0L, people) AS (year, born, died)")
              .where("year IS NOT NULL").groupBy("year").agg(F.sum("born").alias("born"), F.sum("died").alias("died")))
    # One row per year that has a birth or a death.
    in_order = Window.orderBy("year")
    swept = events.withColumns({"left": F.sum(F.col("born") - F.col("died")).over(in_order),
                                "next": F.lead("year").over(in_order)})
    years = F.sequence("year", F.coalesce(F.col("next") - 1, "year"))
    filled = swept.withColumn("of", F.col("year")).withColumn("year", F.explode(years))
    own = F.col("year") == F.col("of")

    def at_event(column: str) -> Column:
        return F.when(own, F.col(column)).otherwise(F.lit(0).cast("long"))

    return filled.select("year", at_event("born").alias("born"), (F.col("left") + at_event("died")).alias("alive"),
                         at_event("died").alias("died"))


def _credit_roles(star: Star) -> DataFrame:
    """Credits with text in ``characters`` and their ``roles``, null where the text is no list of strings."""
    credits = star.rows("Bridge_MoviePrincipals", ["principalId", "personId", "characters"])
    roles = F.from_json("characters", "array<string>", {"allowSingleQuotes": "false"})
    return (credits.where("characters IS NOT NULL")
            .withColumn("roles", F.when(F.col("characters").rlike(ROLE_LIST), roles)))


def unreadable_roles(star: Star) -> DataFrame:
    """``principalId``, ``personId`` and ``characters`` of every credit whose role text cannot be read."""
    return _credit_roles(star).where("roles IS NULL").select("principalId", "personId", "characters")


def roles_by_person(star: Star) -> DataFrame:
    """How many credits each person has in each role.

    A role that one credit names twice counts once. Credits with unreadable
    role text are counted under the null role; ``unreadable_roles`` lists them.
    """
    none = F.array(F.lit(None).cast("string"))
    role = F.explode(F.coalesce(F.array_distinct("roles"), none)).alias("role")
    return (_credit_roles(star).select("personId", role).groupBy("personId", "role")
            .agg(F.count(F.lit(1)).alias("credits")))
