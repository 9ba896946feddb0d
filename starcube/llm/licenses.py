"""Find known licences by the digest of their canonical text.

Licence texts vary in case, punctuation, spelling and copyright lines. With
those normalised away, equal texts have equal digests, so finding a known
licence is a hash join. A document is looked up as a whole and by each of
its lines, since short notices stand on lines of their own. Long texts are
found anywhere, however their lines break: wherever the first words of one
occur, the digest of as long a stretch as the known text is looked up.

Whole texts of the Creative Commons licences other than CC0, of BSD-2-Clause
and of older versions are not included, and BSD-3-Clause only as the
University of California words it; callers can pass others.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.llm.common import table

# Spellings that make no difference, as words of the lower-case text.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sub-license": "sublicense", "non-commercial": "noncommercial",
    "acknowledgement": "acknowledgment", "authorisation": "authorization", "authorised": "authorized",
    "organisation": "organization", "merchantibility": "merchantability", "wilful": "willful",
    "copyright owner": "copyright holder", "http:": "https:", "©": "copyright",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

# Licence, whether it allows commercial reuse, and a text that states it.
KNOWN = [
    ("MIT", True, _MIT),
    ("MIT", True, "MIT License\n" + _MIT),
    ("MIT", True, "The MIT License (MIT)\n" + _MIT),
    ("MIT", True, "Released under the MIT License."),
    ("MIT", True, "Licensed under the MIT License."),
    ("MIT", True, "SPDX-License-Identifier: MIT"),
    ("ISC", True, _ISC + "\n" + _AS_IS),
    ("ISC", True, "ISC License\n" + _ISC + "\n" + _AS_IS),
    ("Apache-2.0", True, "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", True, 'Licensed under the Apache License, Version 2.0 (the "License")'),
    ("Apache-2.0", True, "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", True, "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", True, "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", True, "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", True, "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", True, "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", False, "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-ND-4.0", False, "Licensed under CC BY-NC-ND 4.0."),
    ("CC0-1.0", True, "This work is dedicated to the public domain."),
    ("Proprietary", False, "All rights reserved."),
]
_TEXTS = {"Apache-2.0": "Apache-2.0", "GPL-2.0": "GPL-2", "GPL-3.0": "GPL-3", "LGPL-2.1": "LGPL-2.1",
          "LGPL-3.0": "LGPL-3", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0", "BSD-3-Clause": "BSD"}
KNOWN += [(name, True, (Path(__file__).parent / "license_texts" / f"{file}.txt").read_text("utf-8"))
          for name, file in _TEXTS.items()]
# Many copies stop before the advice on how to apply the terms.
_END = "END OF TERMS AND CONDITIONS"
KNOWN += [(name, commercial, text.partition(_END)[0] + _END) for name, commercial, text in KNOWN if _END in text]
LONG = 20  # words from which a text is sought anywhere, not only on a line of its own
OPENING = 8  # first words that show where a long text may begin


def canonical(text: Column) -> Column:
    """Licence text without the differences that do not matter; line breaks stay."""
    text = F.lower(text)
    for variant, plain in SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(plain))
    # A copyright line names years and holders, which differ between copies; terms that begin with the word stay.
    text = F.regexp_replace(text, r"(?m)^[^\p{L}\p{N}\n]*(?:\(c\)|copyright) (?!(?:holders?|notices?|laws?|licenses?|"
                            r"and|or|in|to|is|interest|statement|treaty|disclaimer)\b)"
                            r"(?:(?!all rights reserved)[^\n])*+", "")
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}\n]++", " "))


def on_one_line(canonical_text: Column) -> Column:
    return F.trim(F.regexp_replace(canonical_text, r"\s++", " "))


def _long_texts_inside(clean: DataFrame, long: list) -> DataFrame:
    """The ``long`` texts that occur in ``flat``, a row for each place."""
    def opening(text: str) -> str:
        return " ".join(text.split()[:OPENING])

    # Canonical texts hold letters, digits and spaces only, so they are patterns as they are.
    begins = rf"(?<![^ ])(?=(?:{'|'.join(sorted({opening(r['text']) for r in long}))})(?![^ ]))"
    # A known text may hold openings of others, which cut it into as many pieces.
    most = max(len(re.findall(begins, r["text"])) for r in long)
    places = clean.select("doc_id", F.split("flat", begins).alias("pieces")).select("doc_id", F.explode(F.transform(
        "pieces", lambda _, i: F.array_join(F.slice("pieces", i + 1, F.lit(most)), ""))).alias("stretch"))
    wanted = clean.sparkSession.createDataFrame(
        [(opening(r["text"]), r["license"], r["commercial"], len(r["text"]), r["text"]) for r in long],
        "opening string, license string, commercial boolean, size int, text string").select(
        "opening", "license", "commercial", "size", F.sha2("text", 256).alias("digest"))
    return (places.withColumn("opening", F.substring_index("stretch", " ", OPENING)).join(F.broadcast(wanted), "opening")
            .where(F.substring("stretch", F.col("size") + 1, F.lit(1)).isin("", " ")
                   & (F.sha2(F.left("stretch", F.col("size")), 256) == F.col("digest")))
            .select("doc_id", "license", "commercial", F.lit(False).alias("whole"), F.lit(1).alias("notices")))


def license_scan(docs: DataFrame, known: list[tuple[str, bool, str]] = KNOWN, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The known licences of every document that states one.

    One row per document id and licence: ``doc_id``, ``license``,
    ``commercial`` (whether it allows commercial reuse), ``whole`` (whether
    the document is that text and nothing else) and ``notices`` (how often it
    occurs). Null and blank texts state none, and no documents give no rows.
    Rows that repeat an id are counted together, null ids as one document.
    """
    spark = docs.sparkSession
    # The known licences are a short list held by the caller.
    texts = spark.createDataFrame(known, "license string, commercial boolean, text string").select(
        "license", "commercial", on_one_line(canonical(F.col("text"))).alias("text")).distinct().collect()
    long = [r for r in texts if len(r["text"].split()) >= LONG]
    # A text with a title holds the one without, which finds both.
    long = [r for r in long if not any(o != r and o["license"] == r["license"] and o["text"] in r["text"] for o in long)]
    digests = spark.createDataFrame(texts, "license string, commercial boolean, text string").select(
        "license", "commercial", F.sha2("text", 256).alias("digest"), (F.size(F.split("text", " ")) >= LONG).alias("long"))

    clean = docs.select(F.col(id_col).alias("doc_id"), canonical(F.col(text_col)).alias("text")).select(
        "doc_id", "text", on_one_line(F.col("text")).alias("flat"))
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(F.lit(False).alias("whole"), line.alias("text")))
    whole = F.array(F.struct(F.lit(True).alias("whole"), F.col("flat").alias("text")))
    parts = clean.select("doc_id", F.explode(F.concat(whole, lines)).alias("part")).select(
        "doc_id", "part.whole", F.sha2(F.trim("part.text"), 256).alias("digest"))
    found = parts.join(F.broadcast(digests), "digest").where(F.col("whole") | ~F.col("long")).select(
        "doc_id", "license", "commercial", "whole", F.when(F.col("whole"), 0).otherwise(1).alias("notices"))
    if long:
        found = found.union(_long_texts_inside(clean, long))
    return found.groupBy("doc_id", "license", "commercial").agg(
        F.max("whole").alias("whole"), F.greatest(F.sum("notices"), F.lit(1)).alias("notices"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences stated in all documents."""
    return license_scan(table(spark, source_dir, "documents"))
