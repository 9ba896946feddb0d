"""Collocations against a brute-force count. All texts are made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest

from starcube.llm import collocations as co

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least, top, longest=4, percent=80):
    counts = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            own.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        total = sum(n for p, n in own.items() if len(p) == 1)
        frequent = {p: n for p, n in own.items() if len(p) > 1 and n >= least}
        covered = {p for q, n in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                   if (p := q[i:i + k]) in frequent and 100 * n >= percent * frequent[p]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total, -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(6)
    words = np.array(["The", "of", "new", "york", "city", "Straße", "a b", "x\x00", "É", "é", "\x1cz"] + [f"w{i}" for i in range(40)])
    chance = 1 / np.arange(1, len(words) + 1)
    ends = np.array([" ", "  ", "\t", ". ", ",", "\n", "\r", "!?"])
    out = [(None if i % 7 == 0 else "en" if i % 3 else "de",
            "".join(w + e for w, e in zip(rng.choice(words, 200, p=chance / chance.sum()),
                                          rng.choice(ends, 200, p=[.8, .05, .05, .02, .02, .02, .02, .02]), strict=True)))
           for i in range(120)]
    out += [("en", "in new york city hall today"), ("en", "new york city hall")] * 20
    out += [("en", None), ("en", ""), (None, " .,"), ("fr", "only once"), ("en", "the same same same " * 3000)]
    return out


@pytest.mark.parametrize("block_words", [500, co.BLOCK_WORDS])
def test_collocations_against_brute_force(spark, rows, block_words):
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, rank int, n int")
    for least, top in ((5, 10_000), (30, 12)):
        found = co.collocations(df.repartition(5), least=least, top=top, block_words=block_words).collect()
        assert sorted(map(tuple, found)) == brute_force(rows, least, top)


def test_empty_and_rare(spark, rows):
    df = spark.createDataFrame(rows[:3], "lang string, text string")
    assert co.collocations(df.limit(0)).collect() == []
    assert co.collocations(df, least=10**6).collect() == []


def test_tiles_count_like_a_dictionary():
    rng = np.random.default_rng(1)
    size = 70_000
    ids = np.minimum(rng.zipf(1.2, 900_000), size).astype(np.int32)
    ids[rng.random(len(ids)) < 0.1] = 0
    keys, counts = co.count_pairs(ids, size)
    want, many = np.unique(co.pair_keys(ids, size), return_counts=True)
    order = np.argsort(keys)
    assert (keys[order] == want[want > 0]).all() and (counts[order] == many[want > 0]).all()
