"""Parsing of missing markers, year and minute text, flags and text length."""

from starcube.functions import clean_text, is_bad_flag, is_bad_int, is_too_long, parse_flag, parse_int


def test_parse_int_truncates_and_rejects_junk(spark):
    values = ["1994", "1994.0", "-2.5", "+7", "\\N", "NULL", "", None, "90 min", "n/a",
              "99999999999", "0090", "1e3", " 12"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_int("v")).collect()]
    assert got == [1994, 1994, -2, 7, None, None, None, None, None, None, None, 90, None, None]
    bad = [r[0] for r in df.select(is_bad_int("v")).collect()]
    assert bad == [False, False, False, False, False, False, False, False, True, True,
                   True, False, True, True]


def test_clean_text_keeps_spaces_case_and_form(spark):
    values = [" movie", "MOVIE", "é", "\\N", "NULL", "", None, "null", "\\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(clean_text("v")).collect()] == [
        " movie", "MOVIE", "é", None, None, None, None, "null", "\\n"]


def test_flags(spark):
    df = spark.createDataFrame([(v,) for v in ["1", "0", "\\N", "2014", None, "true"]], "v string")
    assert [r[0] for r in df.select(parse_flag("v")).collect()] == [True, False, None, None, None, None]
    assert [r[0] for r in df.select(is_bad_flag("v")).collect()] == [False, False, False, True, False, True]


def test_length_counts_characters_not_bytes(spark):
    df = spark.createDataFrame([("é" * 255,), ("é" * 256,), ("a" * 300,), (None,)], "v string")
    assert [r[0] for r in df.select(is_too_long("v")).collect()] == [False, True, True, False]


def test_parsers_agree_with_a_plain_python_version(spark):
    import random
    import re

    rnd = random.Random(11)
    alphabet = "0123456789+-. aN\\"
    values = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 8))) for _ in range(3000)]
    values += ["\\N", "NULL", "", None, "2147483647", "2147483648", "-2147483648", "-2147483649",
               "1994\n", "\n1994", "19\n94"]
    pattern = re.compile(r"([+-]?[0-9]+)([.][0-9]*)?")

    def want_int(v):
        if v is None or not pattern.fullmatch(v):
            return None
        n = int(pattern.fullmatch(v).group(1))
        return n if -2**31 <= n < 2**31 else None

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", parse_int("v").alias("n"), is_bad_int("v").alias("bad"),
                    clean_text("v").alias("t")).collect()
    for row in got:
        v = row.v
        missing = v is None or v in ("\\N", "NULL", "")
        assert row.n == want_int(v), v
        assert row.bad == (not missing and want_int(v) is None), v
        assert row.t == (None if missing else v), v
