"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcube.session import scratch_path


def saved(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to the cluster's shared scratch folder and read back.

    Cuts the lineage, so work that several later steps need runs once and
    survives the loss of an executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")
