"""Language identification by cross-parsing against labelled text.

For every language a suffix automaton is built from a sample of its labelled
texts. A new text is then cut greedily into the longest phrases that occur
in the sample, once per language. Text in the sample's own language needs
few, long phrases. A phrase costs the bits that name a place in the sample,
so samples of different sizes compare fairly, and the language with the
fewest bits wins.

Texts are parsed as lower-case UTF-8 bytes with everything in ASCII that is
no letter taken as one gap, so any script works. Thousands of stretches of
text walk an automaton side by side, one byte a step.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.llm.common import table

UNKNOWN = "und"
# Bytes of sample text per language, and the texts they are drawn from.
SAMPLE_BYTES, SAMPLE_TEXTS = 60_000, 256

_LETTER = re.compile(r"[^\W\d_]")
_GAP, _END = 0, 1
_STRETCH = 256
_LANES = 1 << 14
# Byte -> itself, or the gap for ASCII characters that are no letters.
_BYTES = np.arange(256, dtype=np.uint8)
_BYTES[[b for b in range(128) if not chr(b).isalpha()]] = _GAP


def letters(text: str) -> np.ndarray:
    """Lower-case UTF-8 bytes of ``text`` with each run of ASCII non-letters as one gap."""
    found = _BYTES[np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)]
    gap = found == _GAP
    return found[~(gap & np.concatenate([[False], gap[:-1]]))] if len(found) else found


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts all substrings of ``text``, start state first."""
    steps: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in text:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = steps[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at >= 0 and steps[at].get(symbol) == target:
                    steps[at][symbol] = copy
                    at = link[at]
        last = new
    return steps


@dataclass(frozen=True)
class Parser:
    """One language's automaton as a table that counts phrases while it walks.

    ``moves`` has a row per state and a column per known byte. An entry is
    twice the offset of the next state's row, plus one where a phrase ends.
    """

    language: str
    columns: np.ndarray
    moves: np.ndarray
    phrase_bits: float

    @classmethod
    def learned(cls, language: str, sample: np.ndarray) -> Parser:
        known = np.setdiff1d(np.unique(sample), [_END])
        columns = np.zeros(256, np.int32)  # column 0: bytes that the sample lacks
        columns[known] = np.arange(2, len(known) + 2)
        columns[_END] = 1
        width = len(known) + 2
        steps = suffix_automaton(columns[sample].astype(np.uint8).tobytes())
        moves = np.zeros((len(steps), width), np.int32)
        start = np.zeros(width, np.int32)
        for symbol, target in steps[0].items():
            start[symbol] = target * width
        moves[:] = start * 2 + 1
        moves[:, 1] = 0  # the end of a text costs nothing
        state = np.repeat(np.arange(len(steps)), [len(s) for s in steps])
        pairs = np.array([p for s in steps for p in s.items()], np.int64).reshape(-1, 2)
        moves[state, pairs[:, 0]] = pairs[:, 1] * width * 2
        return cls(language, columns, moves.ravel(), float(np.log2(len(sample) + 2)))

    def phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Phrases that end inside each row of ``lanes``, given as bytes by step and lane."""
        place, found = np.zeros(lanes.shape[1], np.int32), np.zeros(lanes.shape[1], np.int32)
        for column in self.columns[lanes]:
            place += column
            np.take(self.moves, place, out=place, mode="clip")
            found += place & 1
            place >>= 1
        return found


def _by_lanes(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All texts cut into stretches that lie side by side, with each stretch's text."""
    sizes = np.array([-(-len(t) // _STRETCH) for t in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    joined = np.full(sizes.sum() * _STRETCH, _END, np.uint8)
    for text, start in zip(texts, (np.cumsum(sizes) - sizes) * _STRETCH, strict=True):
        joined[start:start + len(text)] = text
    stretches = joined.reshape(-1, _STRETCH)
    for at in range(0, len(stretches), _LANES):
        yield np.ascontiguousarray(stretches[at:at + _LANES].T), owner[at:at + _LANES]


def identify(texts: list[str | None], parsers: list[Parser]) -> tuple[list[str], np.ndarray]:
    """The language of each text and how sure that is, from 0 to 1.

    The score is the chance of the winner when a text's chance under a
    language halves with every bit. Ties go to the language first by name. A
    text without letters is ``und`` with score 0, and so is every text where
    no language was learned.
    """
    kept = [i for i, t in enumerate(texts) if t and parsers and _LETTER.search(t)]
    languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if not kept:
        return languages, scores
    phrases = np.ones((len(parsers), len(kept)))
    for lanes, owner in _by_lanes([letters(texts[i]) for i in kept]):
        for k, parser in enumerate(parsers):
            phrases[k] += np.bincount(owner, parser.phrases(lanes), len(kept))
    bits = phrases * np.array([p.phrase_bits for p in parsers])[:, None]
    best = bits.argmin(axis=0)
    scores[kept] = 1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0)
    for i, k in zip(kept, best, strict=True):
        languages[i] = parsers[k].language
    return languages, scores


def learn_parsers(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  sample_bytes: int = SAMPLE_BYTES, sample_texts: int = SAMPLE_TEXTS) -> list[Parser]:
    """A parser per language, from at most ``sample_bytes`` bytes of its texts.

    Texts are dealt into ``sample_texts`` slots by their hash, and one text of
    each slot is drawn. That needs one small row per slot, copies of a text
    fall into one slot and no language is sorted. Each drawn text gives an
    equal share of the bytes. Null and letterless texts and null languages
    are left out.
    """
    rows = (labelled.select(F.col(lang_col).cast("string").alias("lang"), F.xxhash64(text_col).alias("digest"),
                            F.xxhash64(id_col).alias("place"), F.col(text_col).alias("text"))
            .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")))
    # The text's hash decides in the upper half, the id's hash picks one of its copies.
    pick = F.expr("digest & shiftleft(-1L, 32) | place & 4294967295L")
    drawn = (rows.groupBy("lang", F.pmod("digest", F.lit(sample_texts)).alias("slot")).agg(F.min(pick).alias("pick"))
             .select("lang", "pick"))
    longest = sample_bytes // sample_texts * 16

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [letters(t)[:longest].tobytes() for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                                             ["lang", "pick", "sample"])

    # At most ``sample_texts`` small rows a language are broadcast and reach the caller.
    samples = (rows.withColumn("pick", pick).join(F.broadcast(drawn), ["lang", "pick"]).select("lang", "pick", "text")
               .mapInArrow(cut, "lang string, pick long, sample binary")
               .dropDuplicates(["lang", "pick"]).orderBy("lang", "pick").collect())
    joined: dict[str, list[bytes]] = {}
    for row in samples:
        joined.setdefault(row.lang, []).append(bytes(row.sample))
    return [Parser.learned(lang, np.frombuffer(b"\0".join(p[:sample_bytes // len(parts)] for p in parts), np.uint8))
            for lang, parts in joined.items()]


def languages(docs: DataFrame, parsers: list[Parser], id_col: str = "doc_id", text_col: str = "text",
              **more: Column) -> DataFrame:
    """Every row's id, ``lang_pred`` and ``score`` from its whole text, with ``more`` named columns.

    A null, empty or letterless text is ``und`` with score 0. Repeated and
    null ids stay; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parsers)
    kept = docs.select(F.col(id_col), *[c.alias(n) for n, c in more.items()], F.col(text_col).alias("__text"))
    schema = kept.drop("__text").schema.add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, texts = batch.columns
            found, scores = identify(texts.to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([*others, pa.array(found, pa.string()), pa.array(scores)],
                                             [f.name for f in schema])

    return kept.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of all documents, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter, told by a checksum of the id, that nothing
    was learned from.
    """
    docs = table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return languages(docs, learn_parsers(docs.where(~held_out)), held_out=held_out)
