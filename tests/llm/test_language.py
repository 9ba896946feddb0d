"""Language identification: parsing against brute force, held-out accuracy, odd rows.

All texts are made up for the tests.
"""

import numpy as np
import pytest

from starcube.llm import language

WORDS = {"en": "the and with house water good morning little people think about through",
         "de": "der und mit haus wasser gute morgen kleine leute denken über durch straße",
         "fr": "le et avec maison eau bonne matin petite gens penser été à travers français",
         "ja": "これは 日本語 の 文章 です 今日 は 天気 が いい"}


def sentence(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang].split(), n))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(2)
    rows = [(i, sentence(rng, lang, 30), lang, "x") for i, lang in enumerate(list(WORDS) * 40)]
    rows += [(1000 + i, "the very same words again", "en", "x") for i in range(300)]
    rows += [(2000, None, "en", "x"), (2001, "12 34", "fr", "x"), (2002, "unlabelled words", None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


@pytest.fixture(scope="module")
def parsers(labelled):
    return language.learn_parsers(labelled)


def phrase_count(sample: bytes, text: bytes) -> int:
    """Phrases that end before the text does, by substring search."""
    found = start = 0
    for end in range(len(text)):
        if text[start:end + 1] not in sample:
            found += 1
            start = end if text[end:end + 1] in sample else end + 1
    return found


def test_phrases_equal_substring_search():
    rng = np.random.default_rng(4)
    for symbols in (2, 3, 6):
        sample, text = (rng.integers(97, 97 + symbols + more, size).astype(np.uint8)
                        for size, more in ((300, 0), (language._STRETCH, 1)))
        parser = language.Parser.learned("x", sample)
        assert parser.phrases(text[:, None]).tolist() == [phrase_count(sample.tobytes(), text.tobytes())]


def test_held_out_texts_are_identified(spark, parsers):
    rng = np.random.default_rng(9)
    want = list(WORDS) * 25
    texts = [sentence(rng, lang, int(rng.integers(3, 40))).upper() for lang in want]
    texts[0] = sentence(rng, want[0], 60_000)
    found, scores = language.identify(texts, parsers)
    assert found == want
    assert ((scores > 0) & (scores <= 1)).all()


def test_odd_rows_and_clashing_columns(spark, labelled, parsers):
    rows = {r.doc_id: r for r in language.languages(labelled, parsers).collect()}
    assert len(rows) == labelled.count()
    assert [(rows[i].lang_pred, rows[i].score) for i in (2000, 2001)] == [("und", 0.0)] * 2
    assert rows[1000].lang_pred == "en"
    assert language.languages(labelled.limit(0), parsers).collect() == []
    nothing = language.learn_parsers(labelled.limit(0))
    assert nothing == [] and {r.lang_pred for r in language.languages(labelled, nothing).collect()} == {"und"}
    ids = spark.createDataFrame([(None, "the house"), (None, "the house")], "doc_id long, text string")
    assert [r.lang_pred for r in language.languages(ids, parsers).collect()] == ["en", "en"]
