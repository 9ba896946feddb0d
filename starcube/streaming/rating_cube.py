"""Ratings and votes per genre and start year, kept current while title files arrive.

Each delivery is folded into sums that the stream keeps with its checkpoint:
which titles have been counted, and the totals per genre and year. After a
delivery the whole cube, a few rows per genre and year, is stored as a new
version. A stopped job carries on from the checkpoint: a delivery that was
cut short is taken again and replaces its own version, so no title is lost
or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcube.plans.movies import RATING_SCALE, fact_rows
from starcube.sources.schemas import SOURCE_SCHEMAS

VERSION = "version"
_SCHEMA = "genreName string, startYear int, titles bigint, averageRating double, numVotes bigint"


def arriving_titles(spark: SparkSession, path: str) -> DataFrame:
    """Stream of the title rows in the Parquet files at ``path``.

    All files that have arrived since the last look are one delivery, so a
    backlog costs one pass over the kept sums and the genres, not one per file.
    """
    return spark.readStream.schema(SOURCE_SCHEMAS["movies"]).parquet(path)


def rating_cube(movies: DataFrame, title_genres: DataFrame) -> DataFrame:
    """Titles, mean rating and votes per genre and start year of streamed title rows.

    ``title_genres`` has each ``movieId`` and ``genreName`` once. A title
    counts with its first row; copies in later deliveries change nothing.
    """
    titles = fact_rows(movies).withColumnRenamed("dateKey", "startYear").dropDuplicates(["movieId"])
    sums = titles.join(title_genres, "movieId").groupBy("genreName", "startYear").agg(
        F.count(F.lit(1)).alias("titles"), F.count("averageRating").alias("rated"),
        F.sum(F.col("averageRating").cast(f"decimal(18,{RATING_SCALE})")).alias("ratings"),
        F.sum("numVotes").alias("numVotes"))
    mean = F.when(F.col("rated") > 0, (F.col("ratings") / F.col("rated")).cast("double"))
    return sums.select("genreName", "startYear", "titles", mean.alias("averageRating"), "numVotes")


def keep_current(cube: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Take all deliveries that have arrived, storing the cube under ``output`` after each.

    Run it again, or after a stop, with the same ``checkpoint`` to take only
    what is new.
    """
    def store(rows: DataFrame, delivery: int) -> None:
        rows.write.mode("overwrite").parquet(f"{output}/{VERSION}={delivery}")

    return (cube.writeStream.outputMode("complete").foreachBatch(store)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_cube(spark: SparkSession, output: str) -> DataFrame:
    """The cube as the latest delivery left it."""
    versions = spark.read.schema(f"{_SCHEMA}, {VERSION} bigint").parquet(output)
    # Folder names answer this; no file is read.
    latest = versions.select(F.max(VERSION)).first()[0]
    return versions.where(F.col(VERSION) == (-1 if latest is None else latest)).drop(VERSION)
