"""From raw documents to token files: a training corpus in five stages.

Toxic documents go, one of each group of near copies stays, documents that
hold benchmark items go, sources are mixed to their target weights, and the
result is written as token ids. Each stage works on all that the one before
it kept, and its output is written once, so a lost executor or a later stage
never repeats it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcube.llm.common import saved, table
from starcube.llm.decontamination import decontaminated
from starcube.llm.mixing import mixed_documents
from starcube.llm.simhash import deduplicated
from starcube.llm.token_files import encoded_documents
from starcube.llm.toxicity import train_severity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the severity model, fitted to the labelled ones, does not find toxic."""
    model = train_severity(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
    return without_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most four bits."""
    return deduplicated(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminated(docs, table(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as their source's target asks for."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token files of the corpus; returns each document's place and checksum in them."""
    return encoded_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
