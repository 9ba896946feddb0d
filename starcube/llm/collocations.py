"""Phrase collocations: word pairs counted in tiles, frequent pairs paired again.

Texts become runs of word numbers, in blocks of a million words. The
words of a block are numbered by their frequency in the whole corpus, so
most neighbouring pairs fall among the lowest numbers. The table of all
pairs is cut into square tiles: full tiles are counted by direct address in
a dense array, pairs of sparse tiles are sorted and counted as coordinates.
Spark adds up the blocks' counts and ranks the frequent pairs, which then
take the place of words. Two neighbouring pairs share a word, so a pair of
pairs is a phrase of three words, and a pair of those one of four. Every
part of a frequent phrase is frequent, so no phrase is missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcube.llm.common import saved, table

# Words a block holds before it is closed, after the document that fills it.
BLOCK_WORDS = 1_000_000
# Frequent phrases up to this many are broadcast to find them in the blocks; more are joined by shuffle.
BROADCAST_ROWS = 500_000

# Edge of a tile, the tiles a side that may be dense, and the pairs that make one dense.
_EDGE, _TILES, _DENSE = 256, 128, 1 << 13

# UTF-8 never holds the byte 255, so it can stand for a break between pieces.
_BREAK = b"\xff"
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_SIGNS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _BREAKS,
                         b"abcdefghijklmnopqrstuvwxyz " + _BREAK * len(_BREAKS))

_WORDS = "block long, ids binary, key int, lang string, word string, n long"
_UNITS = "block long, ids binary, names binary"
_PAIRS = "block long, key long, a long, b long, n long"


def packed(ids: np.ndarray) -> bytes:
    """Numbers byte by byte, all lowest bytes first, then the next ones, compressed."""
    planes = np.ascontiguousarray(ids.astype("<i4").view(np.uint8).reshape(-1, 4).T)
    return len(ids).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``packed`` made ``data`` from."""
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 4 * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<i4").ravel()


def split_words(text: str) -> list[bytes]:
    """The words of a text, with a break wherever a piece ends."""
    return text.encode().translate(_SIGNS).replace(_BREAK, b" " + _BREAK + b" ").split()


def word_blocks(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Blocks of texts as word numbers, and each block's words with their counts.

    ``docs`` has ``lang`` and ``text``. A block is one row with ``ids``; the
    other rows are its words, told by ``key``. Words of different languages
    have different numbers, and 0 marks a break.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        rows = ((lang, text) for batch in batches
                for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for number in count():
            following = count(1)
            words: dict[str, dict[bytes, int]] = defaultdict(lambda: defaultdict(following.__next__))
            runs, size = [np.zeros(1, np.int32)], 0
            for lang, text in rows:
                known = words[lang]
                known[_BREAK] = 0
                found = split_words(text)
                runs += [np.fromiter(map(known.__getitem__, found), np.int32, len(found)), runs[0]]
                size += len(found)
                if size >= block_words:
                    break
            if not size:
                return
            ids = np.concatenate(runs)
            counts = np.bincount(ids)
            block = part << 32 | number
            yield pa.RecordBatch.from_pylist([{"block": block, "ids": packed(ids)}], schema)
            for lang, known in words.items():
                del known[_BREAK]
                keys = np.fromiter(known.values(), np.int32, len(known))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), block)), pa.nulls(len(keys), pa.binary()), pa.array(keys),
                     pa.array([lang] * len(keys), pa.string()), pa.array(list(known), pa.binary()).cast(pa.string()),
                     pa.array(counts[keys])], schema=schema)

    schema = pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("key", pa.int32()), ("lang", pa.string()),
                        ("word", pa.string()), ("n", pa.int64())])
    return docs.select("lang", "text").mapInArrow(blocks, _WORDS)


def pair_keys(ids: np.ndarray, size: int) -> np.ndarray:
    """One number per neighbouring pair of numbers up to ``size``; 0 where either is a break."""
    a, b = ids[:-1].astype(np.int64), ids[1:]
    return np.where((a > 0) & (b > 0), a * (size + 1) + b, 0)


def count_pairs(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of neighbouring pairs and how often each occurs."""
    keys = pair_keys(ids, size)
    keys = keys[keys > 0]
    a, b = np.divmod(keys, size + 1)
    low = np.maximum(a, b) < _EDGE * _TILES
    tile = np.where(low, a // _EDGE * _TILES + b // _EDGE, _TILES * _TILES)
    full = np.bincount(tile, minlength=_TILES * _TILES + 1) >= _DENSE
    full[-1] = False
    place = np.cumsum(full) - 1
    dense = full[tile]
    cells = place[tile[dense]] * _EDGE**2 + a[dense] % _EDGE * _EDGE + b[dense] % _EDGE
    counts = np.bincount(cells)
    cell = np.flatnonzero(counts)
    tile = np.flatnonzero(full)[cell // _EDGE**2]
    first = tile // _TILES * _EDGE + cell // _EDGE % _EDGE
    second = tile % _TILES * _EDGE + cell % _EDGE
    sparse, found = np.unique(keys[~dense], return_counts=True)
    return np.concatenate([first * (size + 1) + second, sparse]), np.concatenate([counts[cell], found])


def renumbered(found: np.ndarray, keys: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``found`` with each of the given keys replaced by its name's rank from 1, all else by 0.

    Returns the names in order of their ranks too. Runs of 0 become a single one.
    """
    rank = np.empty(len(names), np.int32)
    order = np.argsort(names)
    rank[order] = np.arange(1, len(names) + 1)
    by_key = np.argsort(keys)
    keys, rank = np.append(keys[by_key], -1), np.append(rank[by_key], 0)
    at = np.searchsorted(keys[:-1], found)
    ids = np.where(keys[at] == found, rank[at], 0).astype(np.int32)
    return ids[(ids > 0) | np.append(True, ids[:-1] > 0)], names[order]


def _units(blocks: pa.Table, found: np.ndarray, ranked: pa.Table) -> pa.Table:
    """The block with ``found`` renumbered by its own frequent units, whose ids are ``names``."""
    ids, names = renumbered(found, ranked["key"].to_numpy(), ranked["id"].to_numpy())
    return pa.table({"block": blocks["block"], "ids": [packed(ids)], "names": [names.tobytes()]})


def _from_words(blocks: pa.Table, ranked: pa.Table) -> pa.Table:
    """A block as its ``ranked`` words, which are the frequent ones."""
    return _units(blocks, unpacked(blocks["ids"][0].as_py()), ranked)


def _from_pairs(blocks: pa.Table, ranked: pa.Table) -> pa.Table:
    """A block in which the ``ranked`` pairs take the place of their parts."""
    ids = unpacked(blocks["ids"][0].as_py())
    return _units(blocks, pair_keys(ids, len(blocks["names"][0].as_py()) // 8), ranked)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """How often units ``a`` and ``b`` are neighbours in each block, where the pair is ``key``.

    Counting again takes less than keeping all pairs: most are rare, and a
    block is a small part of the size of its pairs.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids, names in zip(*batch.columns, strict=True):
                names = np.frombuffer(names.as_py(), np.int64)
                keys, counts = count_pairs(unpacked(ids.as_py()), len(names))
                a, b = np.divmod(keys, len(names) + 1)
                yield pa.RecordBatch.from_pydict({"block": np.full(len(keys), block.as_py()), "key": keys,
                                                  "a": names[a - 1], "b": names[b - 1], "n": counts})

    return blocks.mapInArrow(counted, _PAIRS)


def _ranked(counts: DataFrame, by: list[str], least: int) -> DataFrame:
    """Frequent words or pairs with an ``id`` that grows as they get rarer."""
    totals = counts.groupBy(*by).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return saved(totals.orderBy(F.desc("n"), *by).withColumn("id", F.monotonically_increasing_id()), "phrases")


def _in_units(blocks: DataFrame, counts: DataFrame, ranked: DataFrame, by: list[str], step) -> DataFrame:
    """The blocks with their frequent words or pairs as units."""
    own = ranked.select(*by, "id")
    if ranked.count() <= BROADCAST_ROWS:
        own = F.broadcast(own)
    found = counts.join(own, by).select(F.col("block").alias("within"), "key", "id")
    # A block is a group of its own and never holds more than its words.
    return saved(blocks.groupBy("block").cogroup(found.groupBy("within")).applyInArrow(step, _UNITS), "units", "zstd")


def frequent_phrases(blocks: DataFrame, longest: int, least: int) -> list[DataFrame]:
    """Phrases of 1, 2 and up to ``longest`` words that occur ``least`` times or more.

    Columns: ``id``, ``lang``, ``phrase``, its ``last`` word, its count ``n``,
    the counts of its first 1, 2 and more words (``heads``) and of its last
    ones (``tails``), and ``a`` and ``b``, the ids of the two phrases one word
    shorter that it consists of.
    """
    counts = blocks.where("ids IS NULL")
    words = _ranked(counts, ["lang", "word"], least)
    none = F.array().cast("array<long>")
    found = [words.select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n",
                          none.alias("heads"), none.alias("tails"))]
    units = _in_units(blocks.where("ids IS NOT NULL").select("block", "ids"), counts, words, ["lang", "word"],
                      _from_words)
    for size in range(2, longest + 1):
        counts = pair_counts(units)
        pairs = _ranked(counts, ["a", "b"], least)
        first = found[-1].select(F.col("id").alias("a"), "lang", F.col("phrase").alias("first"),
                                 F.concat("heads", F.array("n")).alias("heads"))
        second = found[-1].select(F.col("id").alias("b"), "last", F.concat("tails", F.array("n")).alias("tails"))
        found.append(saved(pairs.join(first, "a").join(second, "b").select(
            "id", "lang", F.concat_ws(" ", "first", "last").alias("phrase"), "last", "n", "heads", "tails", "a", "b"),
            "phrases"))
        if size < longest:
            units = _in_units(units, counts, pairs, ["a", "b"], _from_pairs)
    return found


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 4, least: int = 30,
                 top: int = 2000, covered_percent: int = 80, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words that stick together.

    Words end at spaces and tabs, phrases also at ``. , ; : ! ?`` and line
    breaks; letters A-Z are lower-cased. A phrase that occurs ``a`` times is
    cut in two, and with ``l`` and ``r`` occurrences of the parts scores
    2,000,000 a / (l + r), rounded down; the cut with the lowest score counts,
    then the first. Phrases inside a longer one that occurs
    ``covered_percent`` as often or more are left out. Null texts are empty,
    and null languages are ``und``. Repeated rows count as often as they
    occur. Ties go to the more frequent phrase, then by its bytes. Without
    frequent phrases the result is empty.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    blocks = saved(word_blocks(texts, block_words), "word-blocks", "zstd")
    sizes = blocks.where("ids IS NULL").groupBy("lang").agg(F.sum("n").alias("words"))
    phrases = frequent_phrases(blocks, longest, least)
    # A cut's score may pass 64 bits before the division.
    cut = F.expr("""array_min(transform(sequence(1, size(heads)), k -> struct(
        cast(n as decimal(20,0)) * 2000000 div (heads[k - 1] + tails[size(tails) - k]) as score,
        k, heads[k - 1] as l, tails[size(tails) - k] as r)))""")
    kept = []
    for size, own in enumerate(phrases[1:], 2):
        if size < longest:
            longer = phrases[size].select(F.explode(F.array("a", "b")).alias("id"), F.col("n").alias("longer"))
            own = (own.join(longer.groupBy("id").agg(F.max("longer").alias("longer")), "id", "left")
                   .where(F.expr(f"longer IS NULL OR cast(longer as decimal(20,0)) * 100"
                                 f" < cast(n as decimal(20,0)) * {covered_percent}")))
        kept.append(own.select("lang", "phrase", F.col("n").alias("a"), cut.alias("cut")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (reduce(DataFrame.union, kept).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score"))


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language over all documents."""
    return collocations(table(spark, source_dir, "documents"))
