"""Training-data operators against brute force, exact round trips and held-out labels.

All texts, addresses, numbers and credentials below are made up for the tests.
"""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starcube.llm import (components, decontamination, licenses, mixing, nearest, personal_data, simhash,
                          token_counts, token_files, toxicity)
from starcube.llm.pieces import PieceTable
from starcube.session import scratch_path

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", None, "  ", " a  b\n c ", "it's 12½ x　y\x1c z", "日本語 тест 🙂🙂", "aaaaaaa " * 40,
       "x <|endoftext|> y<|endoftext|>", "z" * 5000, "the same words again", "the same words again"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with a column whose name clashes with results."""
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 2}", -1.0) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size double")


def test_token_counts_equal_the_library(odd):
    library = Tokenizer.from_file(TOKENIZER)
    rows = {r.doc_id: r for r in token_counts.token_counts(odd, TOKENIZER).collect()}
    for i, text in enumerate(ODD):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (rows[i].n_tokens, rows[i].n_bytes, rows[i].over_limit) == (n, len((text or "").encode()), n > 512)
    assert token_counts.token_counts(odd.limit(0), TOKENIZER).collect() == []


def test_simple8b_round_trip():
    rng = np.random.default_rng(5)
    for bits in (1, 3, 11, 16, 31, 60, 63):
        lengths = rng.integers(0, 90, 12)
        ids = rng.integers(0, 2**bits, lengths.sum(), np.uint64)
        words, sizes = token_files.pack(ids, lengths)
        starts = (np.cumsum(sizes) - sizes)[lengths > 0]
        assert (token_files.unpack(words, starts) == ids).all()


def test_token_files_hold_every_document_in_order(spark, odd):
    library = Tokenizer.from_file(TOKENIZER)
    path = scratch_path(spark, "token-files-test")
    token_files.write_token_files(odd, TOKENIZER, path)
    rows = token_files.decoded_checksums(token_files.read_token_files(spark, path)).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, ODD, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [v.tolist() for v in rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1))]
    vectors[100:400] = [vectors[100]] * 300
    bad = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23]
    df = spark.createDataFrame(list(enumerate(vectors + bad)), "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(df.where("vec_id % 20 = 0"), df, k=10, rows_per_block=1000).collect()
    x = np.array(vectors)
    got = {}
    for r in found:
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    right = 0
    for q in range(0, 3000, 20):
        scores = x @ x[q]
        scores[q] = -np.inf
        want = np.lexsort((np.arange(3000), -scores.round(9)))[:10]
        own = sorted(got[q])
        assert [r for r, _, _ in own] == list(range(1, 11))
        assert np.allclose([s for _, _, s in own], scores[[v for _, v, _ in own]])
        right += len({v for _, v, _ in own} & set(want))
    assert right / 1500 >= 0.9
    assert set(got) == set(range(0, 3000, 20))


def test_repeated_ids_take_one_rank_each(spark):
    x = np.random.default_rng(13).standard_normal((400, 12))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    # Id 1 also has the vectors of 300 to 399; those ids are not given.
    rows = rows[:300] * 3 + [(1, v) for _, v in rows[300:]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(df.where("vec_id < 5"), df, k=10).orderBy("query_id", "rank").collect()
    ids = np.r_[np.arange(300), np.ones(100, int)]
    for q in range(5):
        scores = (x @ x[ids == q].T).max(axis=1)
        best = sorted(((-scores[ids == i].max(), i) for i in range(300) if i != q))[:10]
        own = [r for r in found if r.query_id == q]
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [r.vec_id for r in own] == [i for _, i in best]


def test_near_duplicates_against_brute_force(spark, odd):
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(900)]
    texts = [" ".join(rng.choice(words, 150)) for _ in range(60)]
    texts += [re.sub(r"^\S+", f"edit{i}", texts[i % 20]) for i in range(200)]
    df = spark.createDataFrame(list(enumerate(ODD + texts)), "doc_id long, text string")
    rows = simhash.near_duplicates(df).orderBy("doc_id").collect()
    prints = np.array([int(r.fingerprint, 16) for r in rows], np.uint64)
    close = np.bitwise_count(prints[:, None] ^ prints) <= 4
    label = np.arange(len(rows))
    while ((new := np.where(close, label, len(rows)).min(axis=1)) != label).any():
        label = new
    assert [r.component_id for r in rows] == label.tolist()
    assert simhash.deduplicated(df).count() == len(set(label))
    assert simhash.near_duplicates(df.limit(0)).collect() == []


def test_split_buckets_lose_no_link(spark):
    # Fingerprints in a chain of single-bit steps share most buckets.
    prints = [(i, (1 << i) - 1) for i in range(60)]
    df = spark.createDataFrame(prints, "node long, simhash long")
    links = simhash.fingerprint_links(df, largest=5)
    assert components.connected_components(links).select("component").distinct().collect() == [(0,)]


def test_mix_fills_targets_and_respects_caps(spark):
    rows = [(i, "w " * (1 + i % 7), None if i % 10 == 0 else "big" if i % 3 else f"s{i % 5}") for i in range(4000)]
    df = spark.createDataFrame(rows + [(9999, None, "empty")], "doc_id long, text string, source string")
    mix = mixing.mixture(df).join(df.select("doc_id", "source"), "doc_id")
    sources = mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                        F.first("source_size").alias("size")).collect()
    assert sum(r.target for r in sources) == pytest.approx(1.5 * sum(r["size"] for r in sources))
    assert all(r.target <= 2 * r["size"] and abs(r.taken - r.target) <= 8 for r in sources)
    assert mix.where("taken > 2 * size").count() == 0
    again = mixing.mixed_documents(df)
    assert again.columns == df.columns and again.count() == mix.agg(F.sum("repeats")).first()[0]
    assert mixing.mixture(df.limit(0)).collect() == []


def test_severity_on_held_out_labels(spark):
    rng = np.random.default_rng(2)
    words = [f"word{i}" for i in range(300)]
    bad = ["blarg", "zonk", "fripple"]
    rows = []
    for i in range(1200):
        own = rng.choice(words, 40).tolist()
        toxic = i % 5 == 0
        rows.append((i, " ".join(own + rng.choice(bad, 1 + i % 3).tolist() * toxic), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_severity(df, df.where("doc_id < 900").select("doc_id", "toxic"))
    held = toxicity.toxicity(df.where("doc_id >= 900"), model).collect()
    assert np.mean([r.toxic == (r.doc_id % 5 == 0) for r in held]) > 0.98
    assert all(0 <= r.severity <= 2 for r in held)
    assert toxicity.without_toxic(df, model).where("doc_id % 5 = 0").count() < 12
    empty = toxicity.train_severity(df, df.limit(0).select("doc_id", "toxic"))
    assert not any(r.toxic for r in toxicity.toxicity(df, empty).collect())


def test_given_grades_are_learned_as_they_are(spark):
    rng = np.random.default_rng(21)
    telling = {0: [], 2: ["blarg"], 5: ["zonk"], 9: ["zonk", "blarg", "fripple"]}
    rows = [(i, " ".join([*rng.choice([f"word{k}" for k in range(200)], 30), *telling[grade]]), grade)
            for i in range(1600) for grade in [(0, 0, 2, 5, 9)[i % 5]]]
    df = spark.createDataFrame([*rows, (1600, None, 9), (1601, "blarg", None)], "doc_id long, text string, grade int")
    model = toxicity.train_severity(df, df.where("doc_id < 1200").select("doc_id", "grade"), label_col="grade")
    held = toxicity.toxicity(df.where("doc_id BETWEEN 1200 AND 1599"), model).collect()
    assert np.mean([r.grade == (0, 0, 1, 2, 3)[r.doc_id % 5] for r in held]) > 0.95
    means = [np.mean([r.severity for r in held if r.doc_id % 5 == k]) for k in (1, 2, 3, 4)]
    assert 0 <= means[0] < means[1] < means[2] < means[3] <= 3


def test_benchmark_items_are_found_and_clean_texts_left(spark):
    rng = np.random.default_rng(4)
    words = [f"term{i}" for i in range(4000)]
    items = [" ".join(rng.choice(words, 30)) for _ in range(30)]
    texts = [" ".join(rng.choice(words, 300)) for _ in range(200)]
    for i in range(30):
        own = items[i].split()
        own[7] = "changed"  # a light paraphrase
        texts[i] = texts[i][:500] + " " + " ".join(own) + " " + texts[i][500:]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (77, ""), (78, None)], "item_id long, text string")
    found = decontamination.benchmark_leaks(docs, bench, rank=16).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(30)}
    assert decontamination.benchmark_leaks(docs, bench.limit(0)).collect() == []


def test_a_long_benchmark_item_is_found(spark):
    rng = np.random.default_rng(9)
    words = [f"term{i}" for i in range(4000)]
    items = [" ".join(rng.choice(words, n)) for n in (600, 30, 2500)]
    texts = [" ".join(rng.choice(words, 900)) for _ in range(60)]
    for i, item in enumerate(items):
        texts[i] = f"{texts[i][:700]} {item} {texts[i][700:]}"
    texts[3] += " " + " ".join(items[0].split()[:300])  # half an item is none
    longer = items[0].split()
    for place in range(590, 0, -4):
        longer.insert(place, "added")
    texts[4] += " " + " ".join(longer)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for rank in (256, 16):
        found = decontamination.benchmark_leaks(docs, bench, rank=rank).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2), (4, 0)}
        assert min(r.overlap for r in found) == 1


def test_items_of_one_and_two_words_are_found(spark):
    rng = np.random.default_rng(15)
    texts = [" ".join(rng.choice([f"term{i}" for i in range(500)], 80)) for _ in range(20)]
    texts[3], texts[4] = f"{texts[3]} Zebra, quux", f"quux {texts[4]} zebra"
    texts[5] += " xyzzy"
    docs = spark.createDataFrame(list(enumerate(texts + ["zebra", "quux"])), "doc_id long, text string")
    bench = spark.createDataFrame([(1, "zebra quux"), (2, "xyzzy!"), (3, " ".join(["other words of an item"] * 4))],
                                  "item_id long, text string")
    found = decontamination.benchmark_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(3, 1), (5, 2)}


def test_rows_with_shared_or_missing_ids_are_judged_by_their_text(spark):
    rng = np.random.default_rng(12)
    a, b, c, d, item = (" ".join(rng.choice([f"term{i}" for i in range(4000)], 60)) for _ in range(5))
    rows = [(None, a), (None, b), (None, a), (5, c), (5, d), (3, c), (None, d), (None, f"{b} {item}"), (5, f"{a} {item}")]
    path = scratch_path(spark, "shared-ids-test")
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(path)
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    for docs in (spark.read.parquet(path), spark.createDataFrame(rows, "doc_id long, text string")):
        kept = simhash.deduplicated(docs)
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.collect()} == {(None, a), (None, b), (3, c), (5, d), *rows[-2:]}
        assert kept.count() == 6
        clean = decontamination.decontaminated(docs, bench)
        assert sorted(map(str, clean.collect())) == sorted(map(str, docs.where(~F.col("text").contains(item)).collect()))


def test_licenses_match_despite_spelling(spark):
    mit = next(text for name, _, text in licenses.KNOWN if name == "MIT")
    docs = spark.createDataFrame([
        (1, "Copyright (c) 2020 Some Body\n\n" + mit.upper()), (2, "text\nlicensed under the MIT LICENCE\nmore"),
        (3, "no licence here"), (4, None), (5, "")], "doc_id int, text string")
    assert {(r.doc_id, r.license, r.whole) for r in licenses.license_scan(docs).collect()} == {
        (1, "MIT", True), (2, "MIT", False)}


def test_license_texts_inside_documents(spark):
    text = {name: text for name, _, text in reversed(licenses.KNOWN)}
    full = {name: text for name, _, text in licenses.KNOWN}
    wrapped = text["MIT"].replace("\n", " ").replace("COPYRIGHT HOLDERS", "\nCOPYRIGHT HOLDERS")
    docs = spark.createDataFrame([
        (1, "code\n# " + wrapped.replace("\n", "\n# ") + "\nmore code"), (2, "Copyright 2020 X. All rights reserved."),
        (3, "before\n" + full["GPL-3.0"] + "\nafter"), (4, full["BSD-3-Clause"])], "doc_id int, text string")
    found = {(r.doc_id, r.license): (r.whole, r.notices) for r in licenses.license_scan(docs).collect()}
    assert found[1, "MIT"] == (False, 1) and found[2, "Proprietary"] == (True, 1)
    assert found[3, "GPL-3.0"] == (False, 1) and found[4, "BSD-3-Clause"][0]


def test_long_licenses_are_found_within_a_line_and_often(spark):
    full = {name: text for name, _, text in licenses.KNOWN}
    gpl, isc = full["GPL-3.0"], full["ISC"]
    docs = spark.createDataFrame([
        (1, "Terms: " + " ".join(isc.split()) + " " + isc + " " + gpl + " the end"), (1, isc), (None, isc + isc),
        (2, isc[:-10]), (3, " ".join(isc.split()[:9]) + " " + isc), (4, None), (5, gpl.replace("freedom", "liberty"))],
        "doc_id int, text string").withColumn("license", F.lit("clash"))
    found = {(r.doc_id, r.license): r.notices for r in licenses.license_scan(docs).collect()}
    assert found == {(1, "ISC"): 3, (1, "GPL-3.0"): 1, (None, "ISC"): 2, (3, "ISC"): 1}
    assert licenses.license_scan(docs.limit(0)).collect() == []


def test_personal_data_positions(spark):
    text = "🙂 a@b.c@d.e 1.2.3.4.5 card 4111 1111 1111 1111, +1 (222) 333-4444 and 300.1.1.1"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "1 " * 4000 + "a" * 50000)], "doc_id int, text string")
    rows = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    found = [s.split(":") for s in rows[1].spans.split(",")]
    assert [(k, text[int(a):int(b)]) for k, a, b in found] == [
        ("email", "a@b.c"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (222) 333-4444")]
    assert rows[2].spans == rows[3].spans == "" and rows[2].n_email == 0


def test_rare_credentials_are_learned(spark):
    """Forty made-up credentials among 3,000 texts with other numbers and codes."""
    rng = np.random.default_rng(11)
    signs = np.array(list("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789"))
    rows, planted = [], {}
    for i in range(3040):
        if i % 76 == 0:
            planted[i] = "".join(rng.choice(signs, 18)) + "7"
            rows.append((i, f"log in with {'password' if i else 'entrance'}={planted[i]} today"))
        else:
            rows.append((i, f"order={rng.integers(10**9, 10**10)} of item{rng.integers(10**5, 10**6)} came"))
    docs = spark.createDataFrame([*rows, (9000, None)], "doc_id int, text string").withColumn("found", F.lit("clash"))
    result = personal_data.personal_data(docs, sample=100).collect()
    text = dict(rows)
    found = {r.doc_id: [text[r.doc_id][int(a):int(b)] for kind, a, b in (s.split(":") for s in r.spans.split(",") if s)
                        if kind == "credential"] for r in result if r.n_credential}
    assert found == {i: [word] for i, word in planted.items()}
    assert personal_data.personal_data(docs.limit(0)).collect() == []


def test_row_sums_equal_a_plain_sum_of_each_run():
    vectors = np.random.default_rng(5).standard_normal((30, 4))
    rows = np.random.default_rng(6).integers(0, 30, 300)
    edges = np.array([0, 1, 200, 203, 300])
    expected = [vectors[rows[a:b]].sum(axis=0) for a, b in zip(edges, edges[1:])]
    assert np.allclose(decontamination.row_sums(vectors, rows, edges), expected)


def test_a_full_piece_table_changes_no_ids():
    def encode(pieces):
        coded = [np.frombuffer(p.encode(), np.uint8).astype(np.uint32) for p in pieces]
        return np.concatenate(coded), np.array([len(c) for c in coded])

    table = PieceTable(encode, limit=2)
    for text in ("one two three", "two  three\n four", "", "one two three"):
        rows, = table.rows([text])
        assert bytes(table.ids(rows).astype(np.uint8)).decode() == text
    often = PieceTable(encode, limit=6)
    for i in range(40):
        text = f"often here {i} and {i % 7} again"
        rows, = often.rows([text])
        assert bytes(often.ids(rows).astype(np.uint8)).decode() == text
    assert len(often.lengths) <= 6 + 6
