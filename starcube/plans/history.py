"""The history of the titles: every state that successive deliveries gave them.

A folder holds the history. For each delivery it has the latest version of
every title so far, each beside the version that this delivery superseded, if
any. Taking a delivery reads only the latest versions of the one before, so
the work does not grow with the length of the history, and taking it again
gives the same files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = ("title", "version", "validFrom", "validTo")


def _schema(rows: DataFrame) -> str:
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != "movieId")
    version = f"title struct<{fields}>, version int, validFrom int, validTo int"
    return f"movieId string, {version}, superseded struct<{version}>"


def take_delivery(spark: SparkSession, root: str, titles: DataFrame, delivery: int) -> None:
    """Add delivery number ``delivery``, counted from 1, to the history in ``root``.

    ``titles`` has a ``movieId`` and any other columns; exact copies of a row
    count once. A title that is new, back again or different in any column
    gets a new version. Each side of the comparison is shuffled once, by title.
    """
    own = (titles.repartition("movieId").distinct()
           .select("movieId", F.struct(*[c for c in titles.columns if c != "movieId"]).alias("now")))
    schema = _schema(titles)
    before = (spark.read.schema(schema).parquet(f"{root}/{delivery - 1}") if delivery > 1
              else spark.createDataFrame([], schema)).select("movieId", *_VERSION)
    given = F.col("now").isNotNull()
    goes_on = given & (F.col("validTo") == delivery - 1) & F.col("title").eqNullSafe(F.col("now"))
    starts = given & ~F.coalesce(goes_on, F.lit(False))
    latest = before.join(own, "movieId", "full").select(
        "movieId", F.coalesce("now", "title").alias("title"),
        (F.coalesce("version", F.lit(0)) + starts.cast("int")).alias("version"),
        F.when(starts, F.lit(delivery)).otherwise(F.col("validFrom")).alias("validFrom"),
        F.when(given, F.lit(delivery)).otherwise(F.col("validTo")).alias("validTo"),
        F.when(starts & F.col("version").isNotNull(), F.struct(*_VERSION)).alias("superseded"))
    latest.write.mode("overwrite").parquet(f"{root}/{delivery}")


def title_history(spark: SparkSession, root: str, titles: DataFrame, delivery: int) -> DataFrame:
    """All versions up to ``delivery``, with the columns that ``titles`` has.

    ``validFrom`` and ``validTo`` are a version's first and last delivery;
    ``isCurrent`` marks those that the latest delivery holds.
    """
    taken = [spark.read.schema(_schema(titles)).parquet(f"{root}/{n}") for n in range(1, delivery + 1)]
    found = reduce(DataFrame.unionByName, [rows.where("superseded IS NOT NULL").select("movieId", "superseded.*")
                                           for rows in taken], taken[-1].select("movieId", *_VERSION))
    return found.select("movieId", "version", "validFrom", "validTo",
                        (F.col("validTo") == delivery).alias("isCurrent"), "title.*")
