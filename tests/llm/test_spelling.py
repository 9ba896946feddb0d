"""Spelling variants against brute force. All words are made up for the tests."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from starcube.llm import spelling


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(words):
    forms, rows = {}, {}
    for w, n in words.items():
        near = sorted((-m, v) for v, m in words.items() if v != w and is_near(v, w))
        if near and -near[0][0] >= 10 * n:
            forms[w] = near[0][1]
        rows[w] = (n, len(near), words[forms[w]] if w in forms else None)
    out = set()
    for w, (n, near, form_n) in rows.items():
        root = w
        while root in forms:
            root = forms[root]
        out.add((w, forms.get(w), root, n, near, form_n))
    return out


def variants(seed, size):
    """Words over few letters, so that anagrams and near words are common."""
    rng = np.random.default_rng(seed)
    words = {"".join(rng.choice(list("abéÿ"), rng.integers(7, 10))): int(10 ** rng.uniform(0.4, 5)) for _ in range(size)}
    chain = {"abcdefgh": 100_000, "abcdefg": 9_000, "abcdefgx": 800, "abcdefxx": 70, "abcdexxx": 7}
    return words | chain | {"a" * 4000: 5, "a" * 4001: 60}


@pytest.mark.parametrize("largest", [80_000, 90])
def test_variants_against_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(spelling, "TASK_WORDS", 60)
    near_words = spelling.near_words
    monkeypatch.setattr(spelling, "near_words", lambda words: near_words(words, largest))
    words = variants(3, 900)
    df = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, root string")
    found = [tuple(r) for r in spelling.spelling_variants(df).collect()]
    assert len(found) == len(words)
    assert set(found) == brute_force(words)


def test_word_counts(spark):
    rng = np.random.default_rng(5)
    words = ["Grandfather", "grandmother", "Élégance", "STRAßEN", "letters", "shorter", "seven7letters", "x", "naïveté×"]
    texts = [" ".join(rng.choice(words, 40)) for _ in range(60)] + [None, "", "12 ,", "grandfather" * 900]
    want = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            if h % 31 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            want[run] += 1
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    found = {r.word: r.n for r in spelling.word_counts(df).collect()}
    assert found == {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}
    assert spelling.spelling_variants(spelling.word_counts(df.limit(0))).collect() == []
