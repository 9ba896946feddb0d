"""Count the BPE tokens of every text by rank-synchronous array merging.

The distinct pre-tokens of a batch are held end to end in one numpy array of
symbols. In each round every sequence finds its lowest-ranked adjacent pair
and merges all its occurrences, all sequences at once, until none has a pair
left that the vocabulary can merge. The number of surviving symbols is the
token count.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from starcube.llm.common import table
from starcube.llm.pieces import PieceTable

# The split of byte-level BPE: contractions, then letters, digits or other
# signs with an optional space before them, then runs of white space.
_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PRE_TOKEN = regex.compile(
    rf"'(?:s|t|re|ve|m|ll|d)| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_NONE = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class MergeCounter:
    """Token counts of a byte-level BPE tokenizer read from its JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        self.special = [t["content"] for t in spec["added_tokens"]]
        self._letters = np.array([vocab[c] for c in _byte_letters()], np.int64)
        self._width = max(vocab.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self._width + vocab[b] for a, b in pairs], np.int64)
        merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self._keys, self._ranks, self._merged = keys[order], order, merged
        self._table = PieceTable(self._piece_counts)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self._width + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], _NONE)

    def merge(self, words: list[bytes]) -> np.ndarray:
        """The number of symbols left of each non-empty word after all merges."""
        counts = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self._letters[np.frombuffer(b"".join(words), np.uint8)]
        live, lengths = np.arange(len(words)), counts.copy()
        ranks = np.full(len(symbols), _NONE)
        ranks[:-1] = self._rank(symbols[:-1], symbols[1:])
        ranks[np.cumsum(lengths) - 1] = _NONE
        while len(live):
            lowest = np.minimum.reduceat(ranks, np.cumsum(lengths) - lengths)
            going = lowest != _NONE
            if not going.all():
                counts[live[~going]] = lengths[~going]
                keep = np.repeat(going, lengths)
                symbols, ranks = symbols[keep], ranks[keep]
                live, lengths, lowest = live[going], lengths[going], lowest[going]
                if not len(live):
                    break
            hit = ranks == np.repeat(lowest, lengths)
            at = np.flatnonzero(hit)
            # In a run such as "aaa" the hits overlap: take every other one from its start.
            first = np.diff(at, prepend=-2) != 1
            run_start = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            symbols[at] = self._merged[ranks[at]]
            ranks[at] = ranks[at + 1]  # none if the pair ended its sequence
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            ends = np.cumsum(lengths)
            lengths = lengths - np.bincount(np.searchsorted(ends, at, "right"), minlength=len(lengths))
            at = at - np.arange(len(at))
            symbols, ranks = symbols[keep], ranks[keep]
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(lengths) - 1] = True
            near = np.concatenate([at, at[at > 0] - 1])
            near = near[~last[near]]
            ranks[near] = self._rank(symbols[near], symbols[near + 1])
            ranks[last] = _NONE
        return counts

    def _piece_counts(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = [_PRE_TOKEN.findall(piece) for piece in pieces]
        number = {word: i for i, word in enumerate(dict.fromkeys(w for own in words for w in own))}
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        rows = np.fromiter((number[w] for own in words for w in own), np.int64, int(sizes.sum()))
        counts = self.merge([w.encode() for w in number]) if number else np.empty(0, np.int64)
        sums = np.concatenate([[0], np.cumsum(counts[rows])])
        ends = np.cumsum(sizes)
        return np.empty(0, np.uint32), sums[ends] - sums[ends - sizes]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special string inside a text is one token."""
        found = [[text] for text in texts]
        extra = [0] * len(texts)
        for special in self.special:
            for i, own in enumerate(found):
                if special in texts[i]:
                    found[i] = [part for text in own for part in text.split(special)]
                    extra[i] += len(found[i]) - len(own)
        rows = self._table.rows([part for own in found for part in own if part])
        totals = iter([int(self._table.lengths[r].sum()) for r in rows])
        return [n + sum(next(totals) for part in own if part) for n, own in zip(extra, found)]


@lru_cache(maxsize=1)
def _counter(path: str) -> MergeCounter:
    """One counter per worker process, so its table serves all of its tasks."""
    return MergeCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has over ``limit`` tokens.

    ``tokenizer`` is the path of a byte-level BPE JSON file on every worker.
    A null text counts as empty: no bytes, no tokens. Ids are passed on as
    they are, repeated and null ones too; other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        # Small slices keep the table of pieces near its limit.
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            tokens = counter.count(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                [id_col, "n_bytes", "n_tokens", "over_limit"])

    return docs.select(id_col, text_col).mapInArrow(
        count, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents with the 50k byte-level vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(table(spark, source_dir, "documents"), path)
