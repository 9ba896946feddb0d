"""Genre trends: moving means over years and typical vote counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcube.model import Star
from starcube.plans.movies import RATING_SCALE
from starcube.plans.reports import title_genres

YEARS = 5
# Quantiles are off by at most one part in so many of a genre's titles.
QUANTILE_ACCURACY = 1000


def moving_rating_by_genre(star: Star, years: int = YEARS) -> DataFrame:
    """Mean rating per genre and year, and over that year and the ones before it, ``years`` in all.

    Titles are first summed up per genre and year, and the moving mean adds up
    those sums, so every title weighs the same. Years without titles between
    a genre's first and last are filled in.
    """
    titles = (star.rows("Fact_MovieData", ["movieId", "startYear", "averageRating"])
              .where("startYear IS NOT NULL AND averageRating IS NOT NULL"))
    sums = (titles.join(title_genres(star).distinct(), "movieId").groupBy("genreName", F.col("startYear").alias("year"))
            .agg(F.count(F.lit(1)).alias("titles"),
                 F.sum(F.col("averageRating").cast(f"decimal(18,{RATING_SCALE})")).alias("ratings")))
    # One row per genre and year from here on.
    in_order = Window.partitionBy("genreName").orderBy("year")
    gaps = sums.withColumn("next", F.lead("year").over(in_order))
    own = F.col("filled") == F.col("year")
    filled = gaps.withColumn("filled", F.explode(F.sequence("year", F.coalesce(F.col("next") - 1, "year")))).select(
        "genreName", F.col("filled").alias("year"), F.when(own, F.col("titles")).otherwise(0).alias("titles"),
        F.when(own, F.col("ratings")).alias("ratings"))
    recent = in_order.rangeBetween(1 - years, 0)

    def mean(ratings: Column, titles: Column) -> Column:
        # At 28 digits the quotient keeps 20 after the point.
        return F.when(titles > 0, (ratings.cast(f"decimal(28,{RATING_SCALE})") / titles).cast("double"))

    return filled.select("genreName", "year", "titles", mean(F.col("ratings"), F.col("titles")).alias("averageRating"),
                         mean(F.sum("ratings").over(recent), F.sum("titles").over(recent)).alias("movingRating"))


def vote_quantiles_by_genre(star: Star, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of the vote counts of each genre's titles.

    Both come from one mergeable summary per genre and task. They are vote
    counts that occur in the genre, at most ``1 / accuracy`` off in rank.
    """
    titles = star.rows("Fact_MovieData", ["movieId", "numVotes"]).where("numVotes IS NOT NULL")
    return (titles.join(title_genres(star).distinct(), "movieId").groupBy("genreName").agg(
        F.count(F.lit(1)).alias("titles"),
        F.percentile_approx("numVotes", [0.5, 0.9], accuracy).alias("votes"))
        .select("genreName", "titles", F.col("votes")[0].alias("medianVotes"), F.col("votes")[1].alias("p90Votes")))
