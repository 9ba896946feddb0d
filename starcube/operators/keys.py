"""Dense surrogate keys: number the rows of a DataFrame 1..N without gaps.

A window ``row_number()`` with no partitioning would send every row through
one task, and ``monotonically_increasing_id`` leaves gaps between
partitions. Instead the rows of each part of the input are counted, the
counts are turned into running offsets (one row per part, so that small
window is cheap), and each row adds its position inside its part.

The input is read twice, once for the counts and once for the rows, and
Spark may split files differently each time, as it sizes splits by the cores
it has at that moment. For a plain scan of Parquet files the parts are
therefore the files, and the position is the row's index in its file. Any
other input is written to the checkpoint folder first, which fixes its
partitions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__starcube_part"
_POSITION = "__starcube_position"
_OFFSET = "__starcube_offset"

# monotonically_increasing_id puts the partition index in the upper 31 bits
# and the row's position inside the partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def _by_file(df: DataFrame) -> DataFrame | None:
    """``df`` tagged with each row's file and index in it, or None where the
    rows are not all the rows of Parquet files, each once."""
    try:
        tagged = df.select("*", F.col("_metadata.file_path").alias(_PART),
                           F.col("_metadata.row_index").alias(_POSITION))
    except AnalysisException:
        return None
    # Each row cancels its own index and adds the next, so 0 and the row count are what is left if
    # every index occurs; as many rows as indexes then means once each.
    rows, last = F.count(F.lit(1)), F.max(_POSITION)
    left = F.bit_xor(F.xxhash64(F.col(_POSITION)).bitwiseXOR(F.xxhash64(F.col(_POSITION) + 1)))
    files = tagged.groupBy(_PART).agg(
        (rows == F.count(_POSITION)).alias("known"), (rows == last + 1).alias("whole"),
        (left == F.xxhash64(F.lit(0).cast("long")).bitwiseXOR(F.xxhash64(last + 1))).alias("once"))
    whole = files.agg(F.bool_and(F.col("known") & F.col("whole") & F.col("once"))).first()[0]
    return tagged if whole else None


def numbered(df: DataFrame, name: str, start: int = 1,
             order_by: list[Column] | None = None) -> DataFrame:
    """``df`` with a ``name`` column holding dense numbers from ``start``.

    Without ``order_by`` the numbers follow the input's own order, file by
    file, and no shuffle is needed. With ``order_by`` the rows are first range
    partitioned and sorted, and the sorted result is checkpointed.
    """
    tagged = None if order_by else _by_file(df)
    if tagged is None:
        fixed = (df.sort(*order_by) if order_by else df).checkpoint(eager=True)
        tagged = fixed.select("*", F.spark_partition_id().alias(_PART),
                              F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK))
                              .alias(_POSITION))
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_OFFSET))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum(_OFFSET).over(running), F.lit(0)).alias(_OFFSET))
    # One offsets row per input file or partition: small by construction.
    return (tagged.join(F.broadcast(offsets), _PART)
            .withColumn(name, F.col(_OFFSET) + F.col(_POSITION) + F.lit(start))
            .drop(_PART, _POSITION, _OFFSET))
