"""Mix sources to target weights by capped water-filling.

Every source has a weight and may be repeated at most a few times. The
wanted total is shared by weight; a source whose share exceeds what its
repeats can give is held at that cap, and the excess goes to the others by
weight until no source is above its cap. A source's documents are then taken
a whole number of times each, and a seeded part of them once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcube.llm.common import saved, table
from starcube.operators.keys import numbered

WORDS = r"[^\x20\x09-\x0D]+"
_BIN_BITS = 12


def _draw(id_col: str, seed: int) -> Column:
    """A seeded number from 0 to 2**63 - 1 for each document."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1)


def _key(source_col: str) -> Column:
    """A source name that is never null, so that documents without a source are a source too."""
    return F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))


def document_sizes(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", source_col: str = "source",
                   text_col: str = "text") -> DataFrame:
    """Words of every document with its source key and draw, written once."""
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORDS)), F.lit(0)).cast("long")
    return saved(docs.select(F.col(id_col).alias("id"), _key(source_col).alias("key"), size.alias("size"),
                             _draw(id_col, seed).alias("draw")), "sizes")


def fill_targets(sources: DataFrame, share: float, cap: float) -> DataFrame:
    """``sources`` (``size``, whole-number ``weight``) with each one's ``target``.

    Targets add up to ``share`` of all sizes, or to all caps where those give
    less. Only three sums reach the caller in each round.
    """
    total = sources.agg(F.sum("size")).first()[0] or 0
    level, held = 0.0, -1
    while True:
        full = F.col("size") * cap <= F.col("weight") * level
        count, given, open_weight = sources.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, F.col("size"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0))).first()
        if count == held or not open_weight:
            break
        level, held = (share * total - cap * given) / open_weight, count
    return sources.withColumn("target", F.least(F.col("size") * cap, F.col("weight") * F.lit(float(level)))
                              if open_weight else F.col("size") * F.lit(float(cap)))


def source_plan(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5,
                cap: float = 2.0) -> DataFrame:
    """What to take of each source: ``whole`` repeats, and one more up to draw ``last``.

    Sources in code point order, the one without a name last, get
    ``weights`` in turn. The documents taken once more are those with the
    lowest draws whose sizes come nearest to what is missing. Draws fall into
    bins that are summed first, so only one bin of a source is ever sorted.
    """
    sources = saved(sizes.groupBy("key").agg(F.sum("size").alias("size")), "sources")
    ranked = numbered(sources, "place", order_by=[F.col("key") == "", F.col("key")])
    turn = F.array(*map(F.lit, weights))
    targets = fill_targets(ranked.withColumn(
        "weight", F.element_at(turn, ((F.col("place") - 1) % len(weights) + 1).cast("int"))), share, cap)
    whole = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0)
    targets = saved(targets.select("key", F.col("size").alias("source_size"), F.col("target").cast("double"),
                                   whole.cast("long").alias("whole")), "targets")
    missing = F.col("target") - F.col("whole") * F.col("source_size")

    part = F.shiftright("draw", 63 - _BIN_BITS)
    bins = sizes.groupBy("key", part.alias("bin")).agg(F.sum("size").alias("size"))
    before = Window.partitionBy("key").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    edges = (bins.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).join(targets, "key")
             .where((F.col("before") < missing) & (F.col("before") + F.col("size") >= missing))
             .select("key", "bin", (missing - F.col("before")).alias("missing")))
    edges = saved(edges, "edges")
    running = Window.partitionBy("key").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, 0)
    inside = sizes.withColumn("bin", part).join(edges, ["key", "bin"])
    last = (inside.withColumn("sum", F.sum("size").over(running))
            .groupBy("key").agg(F.max(F.when(F.col("sum") - F.col("size") / 2 <= F.col("missing"), F.col("draw")))
                                .alias("last"), F.min(F.shiftleft("bin", 63 - _BIN_BITS) - 1).alias("earlier")))
    return saved(targets.join(last, "key", "left").select(
        "key", "source_size", "target", "whole",
        F.coalesce("last", "earlier", F.lit(-1)).alias("last")), "plan")


def _repeats(draw: str) -> Column:
    return F.col("whole") + (F.col(draw) <= F.col("last")).cast("long")


def mixture(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, cap: float = 2.0,
            seed: int = 0, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How often the mix takes every document, and the figures behind it.

    Columns: the id as ``doc_id``, ``size`` in words, ``source_size``, its
    source's ``target``, ``repeats`` and ``taken`` (words, repeats counted).
    A null text has size 0, and documents without a source form one. Rows
    that repeat an id are taken alike. The same seed gives the same mix.
    """
    sizes = document_sizes(docs, seed, id_col, source_col, text_col)
    return sizes.join(source_plan(sizes, weights, share, cap), "key").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", _repeats("draw").alias("repeats"),
        (F.col("size") * _repeats("draw")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, cap: float = 2.0,
                    seed: int = 0, id_col: str = "doc_id", source_col: str = "source",
                    text_col: str = "text") -> DataFrame:
    """``docs`` with every row as often as the mix takes it, columns unchanged."""
    plan = source_plan(document_sizes(docs, seed, id_col, source_col, text_col), weights, share, cap)
    # Named apart from any column of the documents.
    plan = plan.select(F.struct("whole", "last").alias("__mix_plan"), F.col("key").alias("__mix_key"))
    found = docs.withColumn("__mix_key", _key(source_col)).join(plan, "__mix_key")
    more = (_draw(id_col, seed) <= F.col("__mix_plan.last")).cast("int")
    copies = F.array_repeat(F.lit(0), F.col("__mix_plan.whole").cast("int") + more)
    return found.withColumn("__mix_copy", F.explode(copies)).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents mixed to 150% of their words, no source over twice its size."""
    return mixture(table(spark, source_dir, "documents"))
