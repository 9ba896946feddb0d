"""Connected components of a large graph with joins and grouping only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has the long columns ``a`` and ``b``. Returns ``node`` and
    ``component``, one row per node of at least one link between two
    different nodes. Each round ties every node to the smallest one near it,
    first among its larger neighbours and then among its smaller ones, so the
    number of rounds grows with the logarithm of the longest chain. Rounds are
    written to the shared scratch folder; only a row count and a checksum
    reach the caller.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = saved(links.distinct(), "components")
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == state:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(links.select("b", "b")).distinct())
        state = seen
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        lowest = lowest.select("a", F.least("a", "low").alias("low"))
        large = (both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        links = saved(small.select("a", F.col("low").alias("b"))
                      .union(small.where("b <> low").select("b", "low")).distinct(), "components")
