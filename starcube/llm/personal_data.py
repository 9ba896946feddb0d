"""Find personal data: exact patterns for common kinds, boosted trees for credentials.

E-mail addresses, IP addresses, card and phone numbers have a form that a
pattern and a checksum settle. Credentials have none: broad generators
propose overlapping spans, gradient-boosted trees judge them by format and
surroundings, and a threshold calibrated on held-out candidates selects what
to redact. All of it runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.llm.common import saved, table

# Possessive repeats and the start conditions keep long runs linear; they
# change no match, since a run that fails from its start fails from within.
_LOCAL = r"[A-Za-z0-9._%+-]"
BASE = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
PROPOSED = {
    "assigned": r"(?<=[=:][\x20\"']{0,2})[A-Za-z0-9_+/.-]{8,}+",
    "mixed": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{8,}+",
}
CREDENTIAL_WORDS = r"(?i)(?:password|passwd|pwd|secret|token|api.?key)[\x20=:\"']*$"
FEATURES = ["size", "digits", "capitals", "hex", "variety", "after_sign", "quoted", "assigned"]
_CONTEXT = 24
_STEPS = 1000  # steps in which scores are told apart


def _valid(kind: str, spans: str) -> Column:
    """The spans whose text passes the check of its kind."""
    def digits(s: Column) -> Column:
        return F.regexp_replace(s["found"], "[^0-9]", "")

    checks = {
        "ip": lambda s: s["found"].rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
        "card": lambda s: F.length(digits(s)).between(13, 19) & F.call_function("luhn_check", digits(s)),
        "phone": lambda s: F.length(digits(s)).between(9, 15),
    }
    return F.filter(spans, checks[kind]) if kind in checks else F.col(spans)


def _with_spans(rows: DataFrame, kind: str, pattern: str) -> DataFrame:
    """Add the matches of ``pattern`` in ``text`` as structs of start, end and found text.

    Splitting at the pattern gives the text between matches, and the lengths
    of both give the positions, in code points.
    """
    between, matches = f"{kind}_between", f"{kind}_matches"
    rows = rows.withColumn(between, F.transform(F.split("text", pattern, -1), F.length))
    rows = rows.withColumn(matches, F.when(
        F.size(between) > 1, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))))
    spans = F.aggregate(
        F.arrays_zip(F.col(between).alias("gap"), F.col(matches).alias("found")),
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,found:string>>)").alias("spans")),
        lambda seen, x: F.when(x["found"].isNull(), seen).otherwise(F.struct(
            (seen["at"] + x["gap"] + F.length(x["found"])).alias("at"),
            F.concat(seen["spans"], F.array(F.struct(
                (seen["at"] + x["gap"]).alias("start"),
                (seen["at"] + x["gap"] + F.length(x["found"])).alias("end"), x["found"].alias("found")))).alias("spans"))),
        lambda seen: seen["spans"])
    none = F.expr("cast(array() as array<struct<start:int,end:int,found:string>>)")
    return rows.withColumn(kind, F.when(F.col(matches).isNull(), none).otherwise(spans)).drop(between, matches)


def _named(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def _features(proposals: DataFrame) -> DataFrame:
    """Format and surroundings of proposed spans (``found``, ``before``, ``after``) as numbers."""
    size = F.length("found")

    def share(pattern: str) -> Column:
        return F.regexp_count("found", F.lit(pattern)) / size

    return proposals.withColumns({
        "size": size.cast("double"), "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "hex": share("[0-9a-f]"), "variety": F.size(F.array_distinct(F.split("found", ""))) / size,
        "after_sign": F.col("before").rlike("[=:][\\x20\"']*$").cast("double"),
        "quoted": F.col("after").rlike("^[\"']").cast("double"),
        "assigned": (F.col("generator") == "assigned").cast("double")})


def _selected(proposals: DataFrame, sample: int, precision: float) -> DataFrame:
    """The proposals that the boosted trees and the calibrated threshold select.

    Candidates next to a word such as "password" are taken as examples of
    credentials and the others as counter-examples. The trees do not see that
    word, so they also recognise credentials without one. Either sort gives up
    to half of the sample, so rare credentials are learned too; the threshold
    rests on all candidates. Equal ones with equal surroundings count once.
    """
    rows = _features(proposals).withColumn("label", F.col("before").rlike(CREDENTIAL_WORDS).cast("double"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="vector")
    examples = saved(rows.select(*FEATURES, "label", F.xxhash64("found", "before", "after").alias("draw")).distinct(),
                     "candidates")
    telling, other = (examples.where(F.col("label") == label).orderBy("draw", *FEATURES).limit(sample // 2)
                      for label in (1, 0))
    fit = saved(telling.union(other), "examples")
    if fit.select("label").distinct().count() < 2:
        return rows.where(F.lit(False))
    model = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=10, maxDepth=3, seed=7).fit(
        vectors.transform(fit))
    step = F.floor(vector_to_array("probability")[1] * _STEPS)
    # One row per step of the score, however many candidates there are.
    counts = (model.transform(vectors.transform(examples)).groupBy(step.alias("step"))
              .agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("seen")).collect())
    threshold, right, seen = _STEPS + 1, 0.0, 0
    for row in sorted(counts, reverse=True):
        right, seen = right + row["right"], seen + row["seen"]
        if right >= precision * seen:
            threshold = row["step"]
    return model.transform(vectors.transform(rows)).where(step >= threshold)


def personal_data(docs: DataFrame, sample: int = 20_000, precision: float = 0.95, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Personal data in every whole text, with positions in code points (end exclusive).

    Columns: ``doc_id``; the number of e-mail addresses, IP addresses, card
    and phone numbers; ``base_sha256``, the digest of their list of
    ``kind:start:end``; ``spans``, that list with the selected credentials
    at its end; and ``n_credential``, their number. ``sample`` bounds the
    candidates that the trees are fitted to and ``precision`` is the share of
    examples that the threshold must reach among all selected ones; without
    examples of both sorts no credential is selected. A null text counts as
    empty, rows that repeat an id stay apart, and no documents give no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    for kind, pattern in BASE.items():
        rows = _with_spans(rows, kind, pattern)
        rows = rows.withColumn(kind, _valid(kind, kind))
    for kind, pattern in PROPOSED.items():
        rows = _with_spans(rows, kind, pattern)

    def proposal(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            F.lit(kind).alias("generator"), s["start"].alias("start"), s["end"].alias("end"), s["found"].alias("found"),
            F.substring(F.col("text"), F.greatest(s["start"] - _CONTEXT, F.lit(0)) + 1,
                        F.least(s["start"], F.lit(_CONTEXT))).alias("before"),
            F.substring(F.col("text"), s["end"] + 1, F.lit(1)).alias("after")))

    found = saved(rows.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row"),
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE],
        F.array_join(F.concat(*[_named(kind, F.col(kind)) for kind in BASE]), ",").alias("base"),
        F.concat(*map(proposal, PROPOSED)).alias("proposals")), "personal-data")
    # Equal rows have equal proposals, so one of each is judged.
    proposals = (found.where(F.size("proposals") > 0).select("row", F.explode("proposals").alias("p"))
                 .select("row", "p.*").distinct())
    chosen = (_selected(proposals, sample, precision).groupBy("row")
              .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("chosen")))
    outer = F.filter("chosen", lambda s: ~F.exists("chosen", lambda o: (o["start"] <= s["start"])
                                                   & (o["end"] >= s["end"]) & (o != s)))
    more = chosen.select("row", F.array_join(_named("credential", outer), ",").alias("more"),
                         F.size(outer).cast("long").alias("n_credential"))
    return found.join(more, "row", "left").select(
        "doc_id", *[f"n_{kind}" for kind in BASE], F.sha2("base", 256).alias("base_sha256"),
        F.concat_ws(",", F.nullif("base", F.lit("")), "more").alias("spans"),
        F.coalesce("n_credential", F.lit(0).cast("long")).alias("n_credential"))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data(table(spark, source_dir, "documents"))
