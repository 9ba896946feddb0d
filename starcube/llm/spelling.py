"""Spelling variants: words one edit apart, found with k-d trees over letter counts.

One inserted, deleted or replaced letter changes the counts of a word's
letters by two at most. Words are therefore indexed as vectors of letter
counts, with a k-d tree per word length. A word searches the trees of its own
length and of the two next to it, and skips every box of counts that one
edit cannot reach. What is left is verified letter by letter.

The upper part of the trees comes from a sample and deals all words over
tasks; each task continues the tree down to small leaves.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.llm.common import saved, table

SHORTEST, LEAST = 7, 2
# A form is this many times as frequent as the words it stands for.
FORM_FACTOR = 10
# Words that decide how the trees' upper parts are cut, and words a task should hold.
SAMPLE_WORDS, TASK_WORDS = 50_000, 20_000

_LETTERS = 32
_LEAF = 128
_HELD = 500_000
# Letter -> its place in a count vector: a to z have their own, the accented ones share six.
_PLACES = np.array([c - 97 if 97 <= c <= 122 else 26 + c % 6 for c in range(256)])

# A tree is a leaf's number, or the letter and count that part its two branches.
Tree = int | tuple[int, int, "Tree", "Tree"]


def _slips(doc_id: str, runs: Counter[str]) -> Iterator[tuple[str, int]]:
    """The runs of a document with a letter missing in about one of 31, always the same ones."""
    start = zlib.crc32(f"{doc_id}:".encode())
    for run, n in runs.items():
        digest = zlib.crc32(run.encode(), start)
        if digest % 31 == 0:
            at = digest % len(run)
            run = run[:at] + run[at + 1:]
        yield run, n


def word_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST,
                least: int = LEAST) -> DataFrame:
    """``word`` and ``n`` of all words of ``shortest`` letters or more that occur ``least`` times.

    Words are runs of Latin letters with A-Z lower-cased. In about one of 31
    runs of a document a letter is left out, which supplies the misspellings
    to be grouped; a checksum of id and run decides.
    """
    word = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def emptied() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(held.values(), pa.int64())],
                                              ["word", "n"])
            held.clear()
            return rows

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for run, n in _slips(doc_id, Counter(word.findall(text.encode().lower().decode()))):
                    if len(run) >= shortest:
                        held[run] += n
                if len(held) > _HELD:
                    yield emptied()
        yield emptied()

    return (docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.coalesce(text_col, F.lit("")))
            .mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least))


def letter_counts(words: list[bytes]) -> np.ndarray:
    """One row per Latin-1 word with the counts of its letters."""
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    places = _PLACES[np.frombuffer(b"".join(words), np.uint8)]
    counts = np.bincount(owner * _LETTERS + places, minlength=len(words) * _LETTERS)
    return np.minimum(counts, 10_000).astype(np.int16).reshape(-1, _LETTERS)


def grow(counts: np.ndarray, rows: np.ndarray, size: int, leaves: list[np.ndarray]) -> Tree:
    """A tree over the given rows; its leaves of about ``size`` rows are added to ``leaves``."""
    if len(rows) > size:
        own = counts[rows]
        below = np.stack([(own <= cut).mean(axis=0) for cut in range(4)])
        cut, letter = np.unravel_index(np.abs(below - 0.5).argmin(), below.shape)
        if 0 < below[cut, letter] < 1:
            left = own[:, letter] <= cut
            return (int(letter), int(cut), grow(counts, rows[left], size, leaves),
                    grow(counts, rows[~left], size, leaves))
    leaves.append(rows)
    return len(leaves) - 1


def reached(tree: Tree, counts: np.ndarray, fewer: np.ndarray, more: np.ndarray,
            rows: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the rows of ``counts`` that may have a partner in it.

    A partner has up to ``fewer`` letters less and up to ``more`` letters more.
    """
    rows = np.arange(len(counts)) if rows is None else rows
    if not len(rows):
        return
    if isinstance(tree, int):
        yield tree, rows
        return
    letter, cut, left, right = tree
    own = counts[:, letter]
    for branch, off, nearest in ((left, own - cut, np.minimum(own, cut)), (right, cut + 1 - own, np.maximum(own, cut + 1))):
        off = np.maximum(off, 0)
        room = fewer if branch is left else more
        near = off <= room
        inside = counts[near]
        inside[:, letter] = nearest[near]
        left_room = room[near] - off[near]
        yield from reached(branch, inside, *((left_room, more[near]) if branch is left else (fewer[near], left_room)),
                           rows[near])


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether words, one a row, differ by one letter; ``long`` may have one letter more than ``short``."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    size = short.shape[1]
    head = np.logical_and.accumulate(short == long[:, :size], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= size


def near_pairs(seekers: list[bytes], members: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All places of a seeker and a member one edit apart. Members have one length."""
    size = len(members[0])
    letters = np.frombuffer(b"".join(members), np.uint8).reshape(-1, size)
    counts = letter_counts(members)
    leaves: list[np.ndarray] = []
    tree = grow(counts, np.arange(len(members)), _LEAF, leaves)
    marks = _marks(counts)
    found = [(np.empty(0, np.int64),) * 2]
    lengths = np.array([len(s) for s in seekers])
    for other in np.unique(lengths):
        places = np.flatnonzero(lengths == other)
        own = np.frombuffer(b"".join([seekers[i] for i in places]), np.uint8).reshape(-1, other)
        sought = letter_counts([seekers[i] for i in places])
        own_marks = _marks(sought)
        fewer, more = (np.full(len(places), int(x), np.int16) for x in (other >= size, other <= size))
        for leaf, rows in reached(tree, sought, fewer, more):
            for at in range(0, len(rows), step := max(1, (1 << 24) // (len(leaves[leaf]) * int(size)))):
                part = rows[at:at + step]
                close = np.bitwise_count(own_marks[part][:, None] ^ marks[leaves[leaf]]) <= 2
                a, b = np.nonzero(close)
                a, b = part[a], leaves[leaf][b]
                near = one_edit(own[a], letters[b]) if other <= size else one_edit(letters[b], own[a])
                found.append((places[a[near]], b[near]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _marks(counts: np.ndarray) -> np.ndarray:
    """Two bits a letter: at least one, at least two. They differ in no more places than the counts."""
    bits = np.concatenate([counts > 0, counts > 1], axis=1)
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


def _upper_trees(words: DataFrame) -> dict[int, Tree]:
    """A tree for each word length, from a sample of the words."""
    every = max(1, words.count() // SAMPLE_WORDS)
    sample = [r.word.encode("latin-1") for r in
              words.where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").collect()]
    trees = {}
    for size in {len(w) for w in sample}:
        counts = letter_counts([w for w in sample if len(w) == size])
        trees[size] = grow(counts, np.arange(len(counts)), max(1, TASK_WORDS // every), [])
    return trees


def _dealt(words: DataFrame, trees: dict[int, Tree]) -> DataFrame:
    """Every word once as a member of its own box, and once as a seeker in each box it can reach."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [w.encode("latin-1") for w in batch.column(0).to_pylist()]
            sizes = np.array([len(w) for w in words])
            rows, boxes, member = [], [], []
            for size in np.unique(sizes):
                places = np.flatnonzero(sizes == size)
                counts = letter_counts([words[i] for i in places])
                for other, edits in ((size, 0), (size - 1, 1), (size, 1), (size + 1, 1)):
                    fewer, more = (np.full(len(places), edits * int(x), np.int16) for x in (other <= size, other >= size))
                    for leaf, found in reached(trees.get(int(other), 0), counts, fewer, more):
                        rows.append(places[found])
                        boxes.append(np.full(len(found), int(other) << 32 | leaf))
                        member.append(np.full(len(found), edits == 0))
            if rows:
                kept = batch.take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(np.concatenate(boxes)),
                                                  pa.array(np.concatenate(member))], ["word", "n", "box", "member"])

    return words.select("word", "n").mapInArrow(deal, "word string, n long, box long, member boolean")


def near_words(words: DataFrame, largest: int = 4 * TASK_WORDS) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``n`` and ``word``) of all words with a word one edit away.

    ``best`` is the most frequent of them, the first by letters in a tie. A
    box of over ``largest`` members is split into parts, and all parts of its
    seekers meet all parts of its members, each two in a task of their own.
    """
    dealt = saved(_dealt(words, _upper_trees(words)), "letter-boxes")
    crowded = (dealt.where("member").groupBy("box").count().where(F.col("count") > largest)
               .select("box", F.ceil(F.col("count") / largest).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    cells = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.when(F.col("member"), own * F.col("parts") + other).otherwise(other * F.col("parts") + own)))

    def search(rows: pa.Table) -> pa.Table:
        member = rows["member"].to_numpy()
        words = np.array([w.encode("latin-1") for w in rows["word"].to_pylist()], object)
        counts = rows["n"].to_numpy()
        seekers, members = words[~member], words[member]
        a, b = near_pairs(seekers.tolist(), members.tolist()) if len(members) else (np.empty(0, int),) * 2
        # Most frequent first, then by letters; the first row of each seeker is its best.
        order = np.lexsort((np.argsort(np.argsort(members))[b], -counts[member][b], a))
        found, first, near = np.unique(a[order], return_index=True, return_counts=True)
        best = b[order][first]
        return pa.Table.from_arrays([pa.array([w.decode("latin-1") for w in side], pa.string())
                                     for side in (seekers[found], members[best])]
                                    + [pa.array(near), pa.array(counts[member][best])],
                                    ["word", "best", "n_near", "n"])

    found = (dealt.join(crowded, "box", "left").withColumn("cell", F.explode(cells)).select("word", "n", "member", "box", "cell")
             .groupBy("box", "cell").applyInArrow(search, "word string, best string, n_near long, n long"))
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "best")).alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.less")).alias("n"), F.col("best.best").alias("word")).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word with a ``form`` leads to, as ``root``.

    Each round doubles the steps taken, and a step multiplies the count, so
    few rounds are needed.
    """
    chains = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = chains.join(ahead, "root", "left")
        if longer.where("next IS NOT NULL").isEmpty():
            return chains
        chains = saved(longer.select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def spelling_variants(words: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """Groups the distinct ``word`` s by spelling; ``n`` says how often each occurs.

    Near words differ by one inserted, deleted or replaced letter. A word's
    ``form`` is its most frequent near word, the first by letters in a tie,
    if that occurs ``factor`` times as often or more, and null otherwise; its
    ``root`` is the end of the chain of forms, or the word itself. Words hold
    letters up to U+00FF only. No words give no rows.
    """
    words = saved(words.select("word", "n"), "words")
    near = words.join(near_words(words), "word", "left")
    form = F.col("best.n") >= F.col("n") * factor
    near = saved(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                             F.when(form, F.col("best.word")).alias("form"), F.when(form, F.col("best.n")).alias("form_n")),
                 "near-words")
    return near.join(_roots(near.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spelling variants among the words of seven letters or more of all documents."""
    return spelling_variants(word_counts(table(spark, source_dir, "documents")))
