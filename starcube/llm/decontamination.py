"""Find benchmark items inside training documents by latent semantic retrieval.

Documents are read as passages over the benchmark's vocabulary. A randomised
singular value decomposition of the passages' TF-IDF matrix, computed where
the passages lie, gives a latent space; passages whose direction in it is
close to an item's are candidates. An item longer than a passage is looked
for part by part, and the text around a candidate is compared with the whole
item. It is a leak when the longest common subsequence covers most of the
item's telling words and the item's ending, which stands for its answer, is
there too. Word order and the answer may survive a paraphrase; chance
similarity has neither.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starcube.llm.common import saved, table
from starcube.operators.keys import numbered

_WORD = re.compile(r"\w+")
BLOCK = 16          # words by which passages advance
WIDTH = 3           # blocks in a passage
PART = 64           # words of an item that are looked for together
_CHUNK = 256        # vocabulary rows summed together


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


class Items:
    """Benchmark items over their own vocabulary; term 0 is every other word."""

    def __init__(self, texts: list[str]):
        own = [words(t) for t in texts]
        seen = Counter(w for item in own for w in set(item))
        self.vocabulary = {w: i for i, w in enumerate(sorted(seen), 1)}
        # Words that many items share, such as articles, tell nothing about one.
        common = max(1, len(set(texts)) // 50)
        self.telling = np.zeros(len(self.vocabulary) + 1, bool)
        self.telling[[i for w, i in self.vocabulary.items() if seen[w] <= common]] = True
        self.terms = [np.array([self.vocabulary[w] for w in item], np.int32) for item in own]
        # An item of common words only, or nearly so for its length, is compared by all its words.
        for item in self.terms:
            if self.telling[item].sum() < max(5, len(item) // 12):
                self.telling[item] = True
        # Equal parts of every item: the item, its first word in it, and how many words the item has besides.
        self.parts, self.part_of = [], []
        for number, item in enumerate(self.terms):
            edges = np.linspace(0, len(item), -(-len(item) // PART) + 1).astype(int).tolist()
            for start, stop in zip(edges, edges[1:]):
                part = item[start:stop]
                if self.telling[part].any():
                    self.parts.append(part[self.telling[part]])
                    self.part_of.append((number, start, len(item) - (stop - start)))
        self.terms = [item[self.telling[item]] for item in self.terms]


def common_subsequence(item: np.ndarray, passage: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each word of the item."""
    places: dict[int, int] = {}
    for i, term in enumerate(item.tolist()):
        places[term] = places.get(term, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for term in passage.tolist():
        hit = row & places.get(term, 0)
        row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def passages(terms: np.ndarray, ends: np.ndarray, telling: np.ndarray, width: int,
             least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Passages with ``least`` telling words or more, of texts that lie end to end.

    Returns the telling terms passage by passage, where each passage starts
    among them, and each one's text and first word in it.
    """
    at = np.flatnonzero(telling[terms])
    text = np.searchsorted(ends, at, "right")
    starts = np.concatenate([[0], ends])
    firsts = np.concatenate([[0], np.cumsum(np.diff(starts) // BLOCK + width)])
    block = firsts[text] + (at - starts[text]) // BLOCK
    window = (block[:, None] + np.arange(width)).ravel()  # counted by the last block of each
    count = np.bincount(window, minlength=1)
    kept = count[window] >= least
    window, owner = window[kept], np.repeat(at, width)[kept]
    order = np.argsort(window, kind="stable")
    window, owner = window[order], owner[order]
    first = np.flatnonzero(np.diff(window, prepend=-1))
    text = np.searchsorted(ends, owner[first], "right")
    return terms[owner], first, text, (window[first] - firsts[text] - width + 1) * BLOCK


def phrase_texts(terms: np.ndarray, ends: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Which of the texts that lie end to end hold the words of ``phrase`` in a row."""
    at = np.flatnonzero(terms[:max(0, len(terms) - len(phrase) + 1)] == phrase[0])
    for i in range(1, len(phrase)):
        at = at[terms[at + i] == phrase[i]]
    text = np.searchsorted(ends, at, "right")
    return np.unique(text[text == np.searchsorted(ends, at + len(phrase) - 1, "right")])


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for whole in batches:
        for start in range(0, whole.num_rows, 2000):
            batch = whole.slice(start, 2000)
            lists = batch.column(1)
            offsets = lists.offsets.to_numpy()
            terms = lists.values.to_numpy()[offsets[0]:offsets[-1]]
            yield batch.column(0), terms, offsets[1:] - offsets[0]


def _groups(first: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Some passages at a time, so their vectors take little memory: the first one's number and all edges."""
    edges = np.append(first, size)
    for low in range(0, len(first), 1024):
        yield low, edges[low:low + 1025]


def row_sums(vectors: np.ndarray, rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of the ``vectors`` that each run of ``rows`` names; runs lie between ``edges``.

    All runs advance together, one row of each at a time; what long runs hold
    beyond the first rows is added run by run.
    """
    together = 64
    order = np.argsort(-np.diff(edges), kind="stable")
    at, shortness = edges[:-1][order], -np.diff(edges)[order]
    total = np.zeros((len(at), vectors.shape[1]), vectors.dtype)
    for place in range(min(together, -shortness[0])):
        going = np.searchsorted(shortness, -place)
        total[:going] += vectors[rows[at[:going] + place]]
    for run in range(np.searchsorted(shortness, -together)):
        total[run] += vectors[rows[at[run] + together:at[run] - shortness[run]]].sum(axis=0)
    sums = np.empty_like(total)
    sums[order] = total
    return sums


def latent_space(read: DataFrame, items: Items, idf: np.ndarray, rank: int) -> np.ndarray:
    """Term weights times the leading singular directions of all passages, items included.

    One pass multiplies the passages' Gram matrix with random columns, and
    what comes out determines the decomposition. Only matrices of the size of
    the benchmark's vocabulary are moved. Items get half of the total weight,
    so each part of one keeps a direction of its own.
    """
    size, columns = len(idf), min(rank + 8, len(idf))
    draw = np.random.default_rng(11).standard_normal((size, columns)).astype(np.float32)
    weighted, telling = (draw * idf[:, None]).astype(np.float32), items.telling

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, columns), np.float32)
        for _, terms, ends in _batches(batches):
            found, first, _, _ = passages(terms, ends, telling, 1, 2)
            for _, edges in _groups(first, len(found)):
                own = found[edges[0]:edges[-1]]
                sums = row_sums(weighted, own, edges - edges[0])
                passage = np.repeat(np.arange(len(sums)), np.diff(edges))
                order = np.argsort(own, kind="stable")
                start = np.flatnonzero(np.diff(own[order], prepend=-1))
                total[own[order][start]] += row_sums(sums, passage[order], np.append(start, len(own)))
        chunks = [(i, total[i:i + _CHUNK]) for i in range(0, size, _CHUNK)]
        chunks = [(i, c.tobytes()) for i, c in chunks if c.any()]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in chunks], pa.int32()),
                                          pa.array([c for _, c in chunks], pa.binary())], ["chunk", "part"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(p.as_py(), np.float32).astype(float) for p in parts["part"])
        return pa.table([parts["chunk"][:1], pa.array([total.tobytes()], pa.binary())], ["chunk", "part"])

    kind = "chunk int, part binary"
    product = np.zeros((size, columns))
    for row in read.mapInArrow(multiply, kind).groupBy("chunk").applyInArrow(add, kind).collect():
        part = np.frombuffer(row["part"]).reshape(-1, columns)
        product[row["chunk"]:row["chunk"] + len(part)] = part
    own = np.zeros((size, columns))
    for part in items.parts:
        np.add.at(own, part, weighted[part].sum(axis=0))
    scale = np.linalg.norm(own) / max(np.linalg.norm(product), 1e-9)
    product = idf[:, None] * (own + min(scale, 1.0) * product)
    shift = 1e-6 * np.linalg.norm(product)
    product += shift * draw
    core = draw.T.astype(float) @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    root = vectors / np.sqrt(np.maximum(values, shift))
    directions = np.linalg.svd(product @ root, full_matrices=False)[0][:, :rank]
    return (idf[:, None] * directions).astype(np.float32)


def _leaks(docs: DataFrame, ids: list, texts: list[str], item_kind: str, cosine: float, overlap: float,
           rank: int) -> DataFrame:
    items = Items(texts)
    size = len(items.vocabulary) + 1
    vocabulary, arrow_kind = items.vocabulary, to_arrow_type(docs.schema["doc_id"].dataType)
    id_kind = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(size, np.int64), 0
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                own = words(text or "")
                found.append(np.fromiter(map(vocabulary.get, own, repeat(0)), np.int32, len(own)))
                seen[np.unique(found[-1])] += 1
            total += len(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.int32())), pa.nulls(len(found), pa.list_(pa.int64()))],
                ["doc_id", "terms", "seen"])
        seen[0] = total
        yield pa.RecordBatch.from_arrays([pa.nulls(1, arrow_kind), pa.nulls(1, pa.list_(pa.int32())),
                                          pa.array([seen], pa.list_(pa.int64()))], ["doc_id", "terms", "seen"])

    rows = saved(docs.mapInArrow(read, f"doc_id {id_kind}, terms array<int>, seen array<long>"), "terms")
    counts = np.ones(size)
    for row in (rows.where("seen is not null").select(F.posexplode("seen").alias("term", "n"))
                .groupBy("term").agg(F.sum("n").alias("n")).collect()):
        counts[row["term"]] += row["n"]
    idf = np.log(1 + counts[0] / counts)
    idf[~items.telling] = 0
    rows = rows.where("terms is not null").select("doc_id", "terms")
    space = latent_space(rows, items, idf, max(rank, len(items.parts)))
    wanted = np.stack([space[part].sum(axis=0) for part in items.parts])
    wanted /= np.maximum(np.linalg.norm(wanted, axis=1, keepdims=True), 1e-9)
    telling = items.telling
    # Too short for a passage of three telling words.
    short = [(number, item) for number, item in enumerate(items.terms) if 0 < len(item) < 3]

    def share_around(item: np.ndarray, doc: np.ndarray, at: int, rest: int) -> float:
        """The share of the item found in order near ``at``, zero without its answer."""
        # The item may reach over either edge of the passage, and words may have been put into it.
        reach = 4 * BLOCK + rest // 2
        around = doc[max(0, at - reach):max(0, at + WIDTH * BLOCK + rest + reach)]
        around = around[telling[around]]
        answer = item[-max(1, len(item) // 4):]
        return common_subsequence(item, around) / len(item) if np.isin(answer, around).mean() >= 0.5 else 0.0

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs_of, terms, ends in _batches(batches):
            own, first, text, start = passages(terms, ends, telling, WIDTH, 3)
            found: dict[tuple[int, int], tuple[float, float]] = {}
            shares: dict[tuple[int, int, int], float] = {}
            for item, phrase in short:
                found |= {(int(doc), item): (1.0, 1.0) for doc in phrase_texts(terms, ends, phrase)}
            for low, part in _groups(first, len(own)):
                place = row_sums(space, own, part)
                near = place @ wanted.T / np.maximum(np.linalg.norm(place, axis=1, keepdims=True), 1e-9)
                for passage, part_no in zip(*np.nonzero(near >= cosine)):
                    doc, (item, before, rest) = int(text[low + passage]), items.part_of[part_no]
                    begin = ends[doc - 1] if doc else 0
                    # Where the item would start if the passage starts with the part.
                    at = int(begin + start[low + passage]) - before
                    place_of = doc, item, at // BLOCK
                    if place_of not in shares:
                        shares[place_of] = share_around(items.terms[item], terms[begin:ends[doc]], at - begin, rest)
                    if shares[place_of] >= overlap:
                        best = found.get((doc, item), (0.0, 0.0))
                        found[doc, item] = max(best, (shares[place_of], float(near[passage, part_no])))
            yield pa.RecordBatch.from_arrays(
                [docs_of.take(pa.array([d for d, _ in found], pa.int64())), pa.array([i for _, i in found], pa.int32()),
                 pa.array([s for s, _ in found.values()], pa.float64()),
                 pa.array([c for _, c in found.values()], pa.float64())], ["doc_id", "item", "overlap", "cosine"])

    names = docs.sparkSession.createDataFrame(list(enumerate(ids)), f"item int, item_id {item_kind}")
    found = rows.mapInArrow(search, f"doc_id {id_kind}, item int, overlap double, cosine double")
    # One row for each item of this bounded batch.
    return found.join(F.broadcast(names), "item").select("doc_id", "item_id", "overlap", "cosine")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.4, overlap: float = 0.7,
                    rank: int = 256, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``overlap`` and ``cosine``.

    ``overlap`` is the share of the item's telling words found in order, and
    the best of an item's places in a document counts. Items may have any
    length; those of over 64 words are looked for in parts, and those of one or
    two words as exact phrases, so a common word makes a poor item. About ``rank``
    parts are searched at a time, as many as the latent space has directions,
    so a benchmark of any size is covered with bounded memory. Items without words
    and null or blank documents match nothing. Rows that repeat a document id
    are reported once.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.where(F.col(item_text_col).rlike(r"[\p{L}\p{N}]")).select(
        F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    kind = items.schema["item_id"].dataType.simpleString()
    parts = F.ceil(F.regexp_count("text", F.lit(r"[\p{L}\p{N}_]+")) / PART)
    batches = max(1, -(-(items.agg(F.sum(parts)).first()[0] or 0) // rank))
    if batches > 1:
        before = F.sum(parts).over(Window.orderBy("item_id", "text").rowsBetween(Window.unboundedPreceding, 0)) - parts
        items = saved(items.withColumn("batch", F.floor(before / rank) + 1), "items")
    else:
        items = items.withColumn("batch", F.lit(1))
    found = spark.createDataFrame([], f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {kind}, "
                                      "overlap double, cosine double")
    for batch in range(1, batches + 1):
        own = items.where(F.col("batch") == batch).orderBy("item_id", "text").collect()
        if own:
            found = found.union(_leaks(docs, [r["item_id"] for r in own], [r["text"] for r in own], kind,
                                       cosine, overlap, rank))
    return found.groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"), F.max("cosine").alias("cosine"))


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, whatever their ids."""
    rows = numbered(docs, "__row")
    leaks = benchmark_leaks(rows, benchmark, id_col="__row").select(F.col("doc_id").alias("__row")).distinct()
    return rows.join(leaks, "__row", "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return benchmark_leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
