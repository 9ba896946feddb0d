"""Caller-supplied SQL over tables registered as temporary views by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its table name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Run ``query`` over ``tables``; their views are gone again once it is planned."""
    register_views(tables)
    try:
        return spark.sql(query)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
