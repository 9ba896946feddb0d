"""Relational databases over JDBC: parallel range reads and batched appends.

The caller supplies the JDBC URL and connection properties (driver class,
user, password); nothing here reads credentials from the environment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows sent per INSERT batch when appending.
DEFAULT_BATCH_SIZE = 10_000


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read ``table``, split into ``num_partitions`` ranges of an integer
    ``partition_column`` read in parallel.

    Without explicit bounds the column's range is queried first. The bounds
    only decide the split points: every row is read exactly once, including
    rows outside them.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is None:
        return reader.load()
    if lower_bound is None or upper_bound is None:
        bounds = (spark.read.format("jdbc").option("url", url)
                  .option("query", f"SELECT MIN({partition_column}) AS lo, "
                                   f"MAX({partition_column}) AS hi FROM {table}"))
        for key, value in properties.items():
            bounds = bounds.option(key, value)
        row = bounds.load().first()
        lower_bound, upper_bound = row[0], row[1]
    if lower_bound is None:
        return reader.load()
    parts = num_partitions or spark.sparkContext.defaultParallelism
    return (reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(max(upper_bound, lower_bound + 1)))
            .option("numPartitions", str(max(1, parts)))
            .load())


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                 batch_size: int = DEFAULT_BATCH_SIZE,
                 column_types: str | None = None) -> None:
    """Append ``df`` to ``table``, creating it if absent, in INSERT batches.

    ``column_types`` overrides the created columns' types (for example
    ``"primaryTitle VARCHAR(2000)"``); by default Spark maps each column to
    the database's widest text and matching numeric types.
    """
    writer = (df.write.format("jdbc").mode("append").option("url", url)
              .option("dbtable", table).option("batchsize", str(batch_size)))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.save()
