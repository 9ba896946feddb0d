"""SimHash near-duplicates, searched with pivot distance tables.

A text's fingerprint has a bit set where over half of its shingle hashes
have it set. Near copies differ in few bits. To find them, distinct
fingerprints are dealt into buckets that any close pair must share at least
once, and inside a bucket the Hamming distances to a set of reference
fingerprints (the pivots) are looked up: by the triangle inequality, two
fingerprints whose distances to one pivot differ by more than the limit
cannot be close. The pairs that no pivot rules out are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.llm.common import saved, table
from starcube.llm.components import connected_components
from starcube.operators.keys import numbered

PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, np.uint64)
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_ROWS = (np.arange(8) * 256).astype(np.int64)


def fingerprint(text: str, shingle: int = 4) -> int:
    """SimHash of the XXH64 hashes (seed 42) of all word shingles, repeats included.

    Letters A-Z are lower-cased and words end at ASCII white space. A text of
    fewer words than a shingle is one shingle; a text of none gives zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(gram, 42) for gram in map(b" ".join, grams)], np.uint64)
    # Count each byte value by place, then the bits of the 8 x 256 possible bytes.
    places = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _BYTE_ROWS
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``simhash`` (the 64 bits as a signed long) of every text; null counts as empty."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t or "", shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "simhash"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(hashed, "id long, simhash long")


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``n`` rows is linked to, directly or not."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def close_pairs(buckets: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all rows of a bucket that chains of close pairs connect.

    Rows come grouped by bucket and, in it, by distance to the first pivot.
    Each row is compared with the next one, the one after and so on while
    both are in one bucket and that distance allows; the other pivots then
    rule out most pairs. Returns each linked row and the row it hangs on, so
    a bucket never yields more links than rows.
    """
    tables = [np.bitwise_count(prints ^ pivot).astype(np.int8) for pivot in PIVOTS]
    at, step, pending = np.arange(len(prints)), 0, 0
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    root = np.arange(len(prints))
    while len(at):
        step += 1
        at = at[at + step < len(prints)]
        at = at[(buckets[at] == buckets[at + step]) & (tables[0][at + step] - tables[0][at] <= distance)]
        pair = at[root[at] != root[at + step]]
        for known in tables[1:]:
            pair = pair[np.abs(known[pair] - known[pair + step]) <= distance]
        pair = pair[np.bitwise_count(prints[pair] ^ prints[pair + step]) <= distance]
        if len(pair):
            left.append(pair)
            right.append(pair + step)
            pending += len(pair)
        if pending > len(prints):  # fold the links found so far
            root = _roots(len(prints), np.concatenate([*left, np.arange(len(root))]), np.concatenate([*right, root]))
            left, right, pending = left[:1], right[:1], 0
    root = _roots(len(prints), np.concatenate([*left, np.arange(len(root))]), np.concatenate([*right, root]))
    linked = np.flatnonzero(root != np.arange(len(root)))
    return linked, root[linked]


def _segments(distance: int) -> list[int]:
    """Masks of which two close fingerprints agree in at least one.

    The 64 bits are cut into two more segments than may differ, so at least
    two segments agree; each pair of segments makes a mask.
    """
    edges = [round(i * 64 / (distance + 2)) for i in range(distance + 3)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(parts, 2)]


def fingerprint_links(prints: DataFrame, distance: int = 4, largest: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits, chains included.

    ``prints`` has distinct ``simhash`` values with a ``node`` id each. A
    bucket of over ``largest`` fingerprints is split into parts, and every
    two parts meet in a task of their own, so no task grows with a bucket and
    no pair is missed.
    """
    signed = [m - (1 << 64) if m >> 63 else m for m in _segments(distance)]
    bands = F.explode(F.array(*[F.struct(F.lit(i).alias("band"), F.col("simhash").bitwiseAND(F.lit(m)).alias("key"))
                                for i, m in enumerate(signed)]))
    rows = prints.select("node", "simhash", bands.alias("at")).select("node", "simhash", "at.band", "at.key")
    heavy = (rows.groupBy("band", "key").count().where(F.col("count") > largest)
             .select("band", "key", F.ceil(F.col("count") / largest).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("simhash"), F.col("parts")).cast("int")
    cells = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other)))
    first = int(PIVOTS[0].view(np.int64))
    rows = (rows.join(heavy, ["band", "key"], "left").withColumn("cell", F.explode(cells))
            .select(F.xxhash64("band", "key", "cell").alias("bucket"), "node", "simhash",
                    F.bit_count(F.col("simhash").bitwiseXOR(F.lit(first))).alias("near")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def solve(rows: np.ndarray) -> pa.RecordBatch:
            child, parent = close_pairs(rows[0], rows[2].view(np.uint64), distance)
            return pa.RecordBatch.from_arrays([pa.array(rows[1][child]), pa.array(rows[1][parent])], ["a", "b"])

        for batch in batches:
            held.append(np.stack([batch.column(i).to_numpy() for i in range(3)]))
            bucket = held[-1][0]
            cut = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if cut:  # all buckets but the last are complete
                yield solve(np.concatenate([*held[:-1], held[-1][:, :cut]], axis=1))
                held = [held[-1][:, cut:]]
        if held:
            yield solve(np.concatenate(held, axis=1))

    return (rows.repartition("bucket").sortWithinPartitions("bucket", "near")
            .select("bucket", "node", "simhash").mapInArrow(link, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Every document with its fingerprint and the smallest id of its group of near copies.

    Fingerprints that differ in at most ``distance`` bits are linked, and
    chains of links make a group. Columns: ``doc_id``, ``fingerprint`` (16
    hex digits) and ``component_id``. A null or blank text has fingerprint
    zero and is linked like any other. Ids are whole numbers; rows that
    repeat an id stay, and a null id belongs to a group without naming it
    unless no other id is there. An empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    # One node for all documents of a fingerprint: exact copies need no links.
    nodes = saved(prints.groupBy("simhash").agg(F.min("id").alias("node")), "nodes")
    groups = connected_components(fingerprint_links(nodes.where("node is not null"), distance))
    labels = (nodes.join(groups, "node", "left")
              .select("simhash", F.coalesce("component", "node").alias("component_id")))
    return prints.join(labels, "simhash").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicated(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest id.

    Only texts decide what is a copy: different texts stay, also where they
    share an id or have none. A row with an id stays rather than one without.
    """
    rows = numbered(docs, "__row")
    groups = near_duplicates(rows, shingle, distance, "__row", text_col).select(
        F.col("doc_id").alias("__row"), "component_id")
    order = F.struct(F.col(id_col).isNull(), F.col(id_col), F.col("__row"))
    first = (groups.join(rows.select("__row", id_col), "__row")
             .groupBy("component_id").agg(F.min_by("__row", order).alias("__row")))
    return rows.join(first, "__row", "left_semi").select(docs.columns)


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near copies among all documents: four-word shingles, at most four differing bits."""
    return near_duplicates(table(spark, source_dir, "documents"))
