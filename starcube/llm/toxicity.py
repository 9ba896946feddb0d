"""Toxicity severity from a cumulative-link ordinal regression over words.

One weight per word is shared by all severity grades; ordered thresholds on
the summed weights separate the grades. The score of a text is its expected
grade, and a text is toxic when a grade above zero is more likely than not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.llm.common import saved, table

_WORD = re.compile(r"\w+")


def word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the distinct lower-case words of a text and of their stems.

    A stem is the first four or five letters of a longer word; it ties
    inflected and compound forms together.
    """
    words = set(_WORD.findall(text.lower()))
    words |= {w[:size] + "*" for size in (4, 5) for w in words if len(w) > size}
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


@dataclass(frozen=True)
class SeverityModel:
    """Word weights by sorted word hash, and the thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def latent(self, text: str) -> float:
        hashes = word_hashes(text)
        if not len(self.words) or not len(hashes):
            return 0.0
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return float(self.weights[at[self.words[at] == hashes]].sum())

    def above(self, latent: np.ndarray) -> np.ndarray:
        """Chance of a grade above each threshold, one row per text."""
        return _logistic(np.asarray(latent, float)[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def severity_grades(labels: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Grades from 0 for clean texts, in the order of the labels.

    Labels that only tell toxic texts from clean ones give the former grade 1
    or 2, by how many telling words they hold.
    """
    levels, grades = np.unique(np.maximum(labels, 0), return_inverse=True)
    if len(levels) > 2:
        return grades
    toxic = labels > 0
    return np.where(toxic, 1 + (hits > np.median(hits[toxic])), 0)


def fit_severity(words: np.ndarray, texts: list[np.ndarray], labels: np.ndarray, penalty: float = 0.02,
                 rounds: int = 400) -> SeverityModel:
    """Fit the model to labelled texts, each given as its hashes among the sorted ``words``.

    Without words, or without texts of both kinds, no text is toxic.
    """
    if not len(words) or not (labels > 0).any() or (labels > 0).all():
        return SeverityModel(np.empty(0, np.uint64), np.empty(0), np.full(2, 50.0))
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    columns = np.searchsorted(words, np.concatenate(texts))
    grades = severity_grades(labels, np.bincount(rows, minlength=len(texts)))
    top = max(2, grades.max())

    # Parameters: word weights, the first threshold, and the log of each gap to the next.
    def unpacked(p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cuts = p[len(words):]
        return p[:len(words)], np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))

    params = np.concatenate([np.zeros(len(words)), [1.0], np.zeros(top - 1)])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    each = np.arange(len(texts))
    for i in range(1, rounds + 1):
        weights, cuts = unpacked(params)
        latent = np.bincount(rows, weights[columns], minlength=len(texts))
        # Chance of each grade: differences of the chances of lying below the thresholds.
        below = np.hstack([np.zeros((len(texts), 1)), _logistic(cuts - latent[:, None]), np.ones((len(texts), 1))])
        slope = below * (1 - below)
        chance = np.maximum(below[each, grades + 1] - below[each, grades], 1e-12)
        high, low = slope[each, grades + 1] / chance, slope[each, grades] / chance
        by_latent = (high - low) / len(texts)
        by_cut = np.array([(low[grades == k + 1].sum() - high[grades == k].sum()) / len(texts)
                           for k in range(top)])
        steps = np.cumsum(by_cut[::-1])[::-1]
        steps[1:] *= np.exp(params[len(words) + 1:])
        slopes = np.concatenate([np.bincount(columns, by_latent[rows], minlength=len(words))
                                 + penalty / len(texts) * weights, steps])
        mean, square = 0.9 * mean + 0.1 * slopes, 0.99 * square + 0.01 * slopes ** 2
        params = params - 0.1 * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-9)
    return SeverityModel(words, *unpacked(params))


def train_severity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> SeverityModel:
    """Fit the model on at most ``sample`` labelled documents, chosen by a hash of their ids.

    ``label_col`` is 0 for clean and above for toxic texts; whole numbers above
    1 are taken as grades of severity. Null labels, ids and texts are left
    out. Only words seen in at least three texts and clearly more
    often in toxic ones than chance explains become features, so long clean
    texts do not add up many small weights. Those words are counted where the
    texts lie, and only they and their places reach the caller.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_hashes(t).view(np.int64) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))],
                                             ["label", "words"])

    # At most ``sample`` small rows, so the broadcast is bounded.
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = saved(texts.join(F.broadcast(chosen), "id").select("label", "text")
                 .mapInArrow(hashed, "label int, words array<long>"), "word-hashes")
    toxic = F.col("label") > 0
    share = F.lit(float(rows.agg(F.mean(toxic.cast("int"))).first()[0] or 0))
    expected = F.col("seen") * share
    words = (rows.select("label", F.explode("words").alias("word")).groupBy("word")
             .agg(F.count(F.lit(1)).alias("seen"), F.count_if(toxic).alias("bad"))
             .where((F.col("seen") >= 3) & (F.col("bad") - expected > 4 * F.sqrt(expected))).select("word").toArrow())
    known = np.sort(words["word"].to_numpy().view(np.uint64))

    def narrowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.intersect1d(np.asarray(w.values).view(np.uint64), known).view(np.int64)
                     for w in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))],
                                             ["label", "words"])

    rows = rows.mapInArrow(narrowed, "label int, words array<long>").toArrow()
    return fit_severity(known, [np.asarray(w.values).view(np.uint64) for w in rows["words"]],
                        rows["label"].to_numpy())


def toxicity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Expected severity of every whole text, its likeliest grade and whether it is toxic.

    Severity lies between 0 and the highest grade, which is 2 unless the model
    was fitted to given grades. A null or wordless text has no evidence and
    scores as a clean one. Rows are passed on as they are, repeated and null
    ids too; no documents give no rows.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = model.above(np.array([model.latent(t or "") for t in batch.column(1).to_pylist()]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(above.sum(axis=1)), pa.array((above > 0.5).sum(axis=1), pa.int32()),
                 pa.array(above[:, 0] > 0.5)], [id_col, "severity", "grade", "toxic"])

    return docs.select(id_col, text_col).mapInArrow(
        score, f"`{id_col}` {kind}, severity double, grade int, toxic boolean")


def without_toxic(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the toxic ones, columns unchanged."""
    place = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            latent = np.array([model.latent(t or "") for t in batch.column(place).to_pylist()])
            yield batch.filter(pa.array(model.above(latent)[:, 0] <= 0.5))

    return docs.mapInArrow(clean, docs.schema)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Severity of all documents, by a model fitted to the labelled ones."""
    docs = table(spark, source_dir, "documents")
    return toxicity(docs, train_severity(docs, table(spark, source_dir, "labels")))
