"""Token-id files: tokenised documents packed with Simple-8b word-aligned coding.

A 64-bit word holds a 4-bit selector and 60 bits of payload. The selector
says how many ids share the word and how many bits each has, so small ids
pack densely. An id too wide for 60 bits is escaped: its selector announces
a plain 64-bit value in the following word. Every ``BLOCK`` ids start a new
word, and a table of block offsets lets a reader decode all blocks at once.

The files are Parquet, one row per document in ascending id order:

====================  =======================================================
``doc_id``            the document
``n_tokens``          its ids, the end-of-document id included
``offset``            ids of the file's earlier documents
``words``             its coded words, 64-bit little-endian
``blocks``            the first word of each of its blocks
``shard``             the file's place in the order of files
====================  =======================================================
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcube.llm.common import table
from starcube.llm.pieces import PieceTable
from starcube.session import scratch_path

BLOCK = 1024
# Ids in a word and bits of each, by selector from 1; selector 0 is the escape.
LAYOUTS = ((1, 60), (2, 30), (3, 20), (4, 15), (5, 12), (6, 10), (7, 8), (8, 7), (10, 6),
           (12, 5), (15, 4), (20, 3), (30, 2), (60, 1))
_COUNTS = np.array([1, *(n for n, _ in LAYOUTS)], np.int64)
_BITS = np.array([64, *(b for _, b in LAYOUTS)], np.uint64)


def pack(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code sequences that lie end to end in ``ids``.

    Returns the words and the number of words of each sequence. Each word
    takes as many of the next ids as fit; all sequences advance together.
    """
    ids = ids.astype(np.uint64)
    ends = np.cumsum(lengths)
    selector = np.zeros(len(ids), np.uint8)
    room = (np.repeat(ends, lengths) - np.arange(len(ids))).clip(max=60).astype(np.uint8)
    for number, (count, bits) in enumerate(LAYOUTS, 1):
        narrow = ids < np.uint64(1 << bits)
        if not narrow.any():
            break
        span = 1  # narrow[i] comes to say that the ids from i to i + span - 1 are narrow
        while span < count:
            step = min(span, count - span)
            narrow[:-step] &= narrow[step:]
            narrow[-step:] = False
            span += step
        np.copyto(selector, number, where=narrow & (room >= count))
    at, stop = (ends - lengths)[lengths > 0], ends[lengths > 0]
    starts = np.zeros(len(ids), bool)
    while len(at):
        starts[at] = True
        at = at + _COUNTS[selector[at]]
        going = at < stop
        at, stop = at[going], stop[going]
    at = np.flatnonzero(starts)
    chosen = selector[at]
    size = np.where(chosen == 0, 2, 1)
    place = np.cumsum(size) - size
    words = np.zeros(int(size.sum()), np.uint64)
    for number, (count, bits) in enumerate(LAYOUTS, 1):
        own = chosen == number
        if own.any():
            value = np.full(int(own.sum()), number, np.uint64)
            for i in range(count):
                value |= ids[at[own] + i] << np.uint64(4 + i * bits)
            words[place[own]] = value
    words[place[chosen == 0] + 1] = ids[at[chosen == 0]]
    total = np.concatenate([[0], np.cumsum(size)])
    edges = np.searchsorted(at, np.concatenate([[0], ends]))
    return words, np.diff(total[edges])


def unpack(words: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The ids of coded ``words``; ``blocks`` holds the first word of each block."""
    return unpack_all(words, blocks, blocks[:0])[0]


def unpack_all(words: np.ndarray, blocks: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of coded ``words``, and how many of them lie before each word in ``edges``.

    Sequences may lie end to end; an edge is the first word of one.
    """
    selector = (words & np.uint64(15)).astype(np.int64)
    if (selector == 0).any():
        # The word after an escape is plain data. A block starts with a selector,
        # so escapes are followed within their blocks, all blocks at once.
        plain = np.zeros(len(words), bool)
        at, stop = blocks.astype(np.int64), np.append(blocks[1:], len(words)).astype(np.int64)
        while len(at):
            escaped = at[selector[at] == 0]
            plain[escaped + 1] = True
            at = at + np.where(selector[at] == 0, 2, 1)
            going = at < stop
            at, stop = at[going], stop[going]
    else:
        plain = np.zeros(len(words), bool)
    heads = np.flatnonzero(~plain)
    chosen = selector[heads]
    counts = _COUNTS[chosen]
    first = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), np.uint64)
    for number, (count, bits) in enumerate(LAYOUTS, 1):
        own = chosen == number
        if own.any():
            value, to = words[heads[own]], first[own]
            for i in range(count):
                ids[to + i] = value >> np.uint64(4 + i * bits) & np.uint64((1 << bits) - 1)
    ids[first[chosen == 0]] = words[heads[chosen == 0] + 1]
    return ids, first[np.searchsorted(heads, edges)]


# A piece whose only space is its first character.
_ONE_SPACE = re.compile(r" \S[^ ]*")


class Encoder:
    """Whole texts to ids with the tokenizers library, each distinct piece encoded once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._spaced = np.zeros(self._tokenizer.get_vocab_size() + 1, bool)
        self._spaced[[i for token, i in self._tokenizer.get_vocab().items() if token[0] == "\u0120"]] = True
        self._table = PieceTable(self._pieces)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32)
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces end to end, and how many each has.

        A piece whose only space is its first character can be encoded in one
        line with others of its kind: the tokens that begin with a space tell
        where each starts.
        """
        alike = np.array(list(map(bool, map(_ONE_SPACE.fullmatch, pieces))), bool)
        line = list(compress(pieces, alike))
        rest = self._ids(list(compress(pieces, ~alike)))
        joined = self._ids(["".join(line[i:i + 1000]) for i in range(0, len(line), 1000)])
        ids = np.concatenate([np.empty(0, np.uint32), *joined])
        starts = np.flatnonzero(self._spaced[ids])
        lengths = np.zeros(len(pieces), np.int64)
        lengths[alike] = np.diff(starts, append=len(ids))
        lengths[~alike] = [len(r) for r in rest]
        out = np.empty(int(lengths.sum()), np.uint32)
        mine = np.repeat(alike, lengths)
        out[mine], out[~mine] = ids, np.concatenate([np.empty(0, np.uint32), *rest])
        return out, lengths

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        # A special string takes part in the split, so its texts are encoded in one go.
        whole = {i for i, t in enumerate(texts) if any(s in t for s in self._special)}
        rows = self._table.rows(["" if i in whole else t for i, t in enumerate(texts)])
        return [np.array(self._tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32)
                if i in whole else self._table.ids(r) for i, r in enumerate(rows)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """One encoder per worker process, so its table serves all of its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every whole text to ``path``, in ascending id order.

    ``tokenizer`` is the path of a byte-level BPE JSON file on every worker.
    ``end_id`` closes each document. A null text counts as empty, and a null
    id sorts first. Repeated ids keep all their rows, ordered by text.
    An empty table gives an empty folder of files.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, offset long, words binary, blocks array<int>, shard int"

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, offset, end = _encoder(tokenizer), 0, np.array([end_id], np.uint32)
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                found = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
                sizes = np.fromiter(map(len, found), np.int64, len(found)) + 1
                ids = np.concatenate([x for own in found for x in (own, end)])
                n_blocks = -(-sizes // BLOCK)
                lengths = np.full(int(n_blocks.sum()), BLOCK, np.int64)
                last = np.cumsum(n_blocks) - 1
                lengths[last] = sizes - (n_blocks - 1) * BLOCK
                words, per_block = pack(ids, lengths)
                edge = np.concatenate([[0], np.cumsum(per_block)])
                firsts = last - n_blocks + 1
                coded = [words[edge[a]:edge[b + 1]].astype("<u8").tobytes() for a, b in zip(firsts, last)]
                blocks = [(edge[a:b + 1] - edge[a]).astype(np.int32) for a, b in zip(firsts, last)]
                offsets = offset + np.cumsum(sizes) - sizes
                offset += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes), pa.array(offsets), pa.array(coded, pa.binary()),
                     pa.array(blocks, pa.list_(pa.int32())), batch.column(2)],
                    ["doc_id", "n_tokens", "offset", "words", "blocks", "shard"])

    ordered = docs.select(id_col, text_col).repartitionByRange(F.col(id_col)).sortWithinPartitions(
        id_col, text_col)
    ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(code, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files with ``start``, the ids of all documents before each one."""
    rows = spark.read.parquet(path)
    # One row per file: a short list, whatever the number of documents.
    sizes = rows.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return (rows.join(F.broadcast(sizes), "shard")
            .withColumn("start", F.col("base") + F.col("offset")).drop("base"))


def decoded_checksums(rows: DataFrame) -> DataFrame:
    """Decode token-file rows: id, start, number of ids and their CRC-32."""
    kind = rows.schema["doc_id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                coded = batch.column(2).to_pylist()
                lengths = np.fromiter(map(len, coded), np.int64, len(coded)) // 8
                edges = np.cumsum(lengths) - lengths
                blocks = batch.column(3).flatten().to_numpy() + np.repeat(
                    edges, batch.column(3).value_lengths().to_numpy())
                ids, cuts = unpack_all(np.frombuffer(b"".join(coded), "<u8"), blocks, edges)
                ids, cuts = ids.astype("<u4"), np.append(cuts, len(ids))
                sums = [zlib.crc32(ids[a:b]) for a, b in pairwise(cuts.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(np.diff(cuts)), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.select("doc_id", "start", "words", "blocks").mapInArrow(
        decode, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def encoded_documents(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files in the shared scratch folder and read them back."""
    spark = docs.sparkSession
    path = scratch_path(spark, "token-files")
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return decoded_checksums(read_token_files(spark, path))


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token files, read back with their place and checksum."""
    return encoded_documents(table(spark, source_dir, "documents"))
