"""Tokenise each distinct stretch of text once.

A byte-level BPE tokenizer splits text into pre-tokens before merging, and a
single space between two non-space characters always starts a new pre-token.
Text can therefore be cut at those spaces, each distinct piece encoded once,
and whole texts put together from the pieces' results, with the same ids as
encoding the text in one go.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

# A single space with text on both sides: always a pre-token boundary.
_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")


class PieceTable:
    """Encoded pieces, numbered as they first appear, up to ``limit`` of them.

    ``encode`` takes a list of texts and returns their ids end to end and the
    number of ids of each. The table empties itself between batches once it
    holds more than ``limit`` pieces, which bounds its memory; results do not
    depend on the limit.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 limit: int = 250_000):
        self._encode = encode
        self._limit = limit
        self._clear()

    def _clear(self) -> None:
        self._index: dict[str, int] = {}
        self._unsafe: set[str] = set()
        self._ids = np.empty(0, np.uint32)
        self._starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)

    def rows(self, texts: list[str]) -> list[np.ndarray]:
        """The piece numbers of every text, in text order."""
        if len(self._index) > self._limit:
            self._clear()
        keys = [self._quick(text) for text in texts]
        new = set().union(*keys).difference(self._index, self._unsafe)
        # White space next to a cut makes the cut unsafe; such texts are cut again with care.
        odd = {k for k in new if k != k.strip() and (k[:1] != " " or k[1:] != k.strip())}
        odd |= new & {"", " "}
        self._unsafe |= odd
        new -= odd
        if self._unsafe:
            for i, own in enumerate(keys):
                if not self._unsafe.isdisjoint(own):
                    keys[i] = self._careful(texts[i])
                    new.update(k for k in keys[i] if k not in self._index)
        if new:
            self._add(list(new))
        find = self._index.__getitem__
        return [np.fromiter(map(find, own), np.int64, len(own)) for own in keys]

    # A key without a leading space follows a cut, so its text has one; the
    # first piece of a text is marked with a leading space instead.
    @staticmethod
    def _quick(text: str) -> list[str]:
        parts = text.split(" ")
        parts[0] = " " + parts[0]
        return parts

    @staticmethod
    def _careful(text: str) -> list[str]:
        parts = _BOUNDARY.split(text)
        parts[0] = " " + parts[0]
        return parts

    def _add(self, new: list[str]) -> None:
        ids, lengths = self._encode([k[1:] if k[0] == " " else " " + k for k in new])
        base = len(self._index)
        self._index.update(zip(new, range(base, base + len(new))))
        starts = len(self._ids) + np.cumsum(lengths) - lengths
        self._ids = np.concatenate([self._ids, ids])
        self._starts = np.concatenate([self._starts, starts])
        self.lengths = np.concatenate([self.lengths, lengths])

    def ids(self, rows: np.ndarray) -> np.ndarray:
        """The ids of a text from its piece numbers."""
        lengths = self.lengths[rows]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self._ids[np.repeat(self._starts[rows] - ends + lengths, lengths) + np.arange(total)]
