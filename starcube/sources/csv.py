"""Header CSV reading and writing.

The options are chosen so that text survives a round trip exactly: a
double quote inside a field is doubled (``escape='"'``), so a backslash is
an ordinary character; leading and trailing spaces are neither trimmed on
write nor on read; quoted fields may span lines. On read, an unquoted empty
field is null while a quoted empty field (``""``) is empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starcube.operators.keys import numbered
from starcube.sources.tables import conform

# Null marker for reading. Spark turns a field equal to ``nullValue`` into
# null; with the default (empty text) a quoted ``""`` would become null too.
# NUL never occurs in text, so only unquoted empty fields (which the parser
# itself reports as missing) are null.
_READ_NULL = "\u0000"

_COMMON = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True,
                  null_value: str = _READ_NULL) -> DataFrame:
    """Every column of header CSV files as text, named from the header.

    ``multi_line`` allows quoted fields that contain line breaks; each file
    is then read by one task, and a folder of part files still reads in
    parallel.
    """
    return (spark.read.options(**_COMMON)
            .option("multiLine", str(multi_line).lower())
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("nullValue", null_value)
            .option("inferSchema", "false")
            .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             multi_line: bool = True, infer_types: bool = False) -> DataFrame:
    """Header CSV with columns bound by header name, not position.

    With a ``schema`` the named columns are cast to its types and put in its
    order. Without one every column is text, or, with ``infer_types``, typed
    by Spark's sampling of the values (an extra pass over the files).
    """
    df = read_csv_text(spark, path, multi_line=multi_line)
    if schema is None:
        if infer_types:
            return (spark.read.options(**_COMMON).option("multiLine", str(multi_line).lower())
                    .option("ignoreLeadingWhiteSpace", "false")
                    .option("ignoreTrailingWhiteSpace", "false")
                    .option("nullValue", _READ_NULL).option("inferSchema", "true").csv(path))
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}; header has {df.columns}")
    return conform(df, schema)


def read_csv_in_order(spark: SparkSession, path: str, schema: StructType | None = None,
                      position: str = "position") -> DataFrame:
    """Header CSV read back with each row's 1-based position in file order.

    Rows are ordered by file name, by block within the file and by their
    order inside the block, then numbered densely without a single-task
    window.
    """
    text = read_csv_text(spark, path)
    tagged = text.select(
        "*",
        F.col("_metadata.file_name").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__seq"))
    ordered = numbered(tagged, position, order_by=[F.col("__file"), F.col("__block"),
                                                   F.col("__seq")])
    fields = schema.fields if schema is not None else text_schema(text.columns).fields
    return ordered.select(
        F.col(position).cast("int").alias(position),
        *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in fields])


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              null_value: str | None = None, mode: str = "overwrite",
              quote_all: bool = False, order_by: list[Column] | None = None) -> None:
    """Write header CSV to the folder ``path``, replacing an earlier one.

    Row order is kept: a sorted DataFrame writes its range partitions to
    part files in order. ``single_file`` funnels the rows into one file, sorted
    by ``order_by`` there; use it only for results of bounded size. ``null_value`` is the text written
    for null (empty by default). Fields are quoted where CSV needs it; with
    ``quote_all`` every one is, so readers that trim keep edge spaces.
    """
    if single_file:
        df = df.coalesce(1)
        if order_by:
            df = df.sortWithinPartitions(*order_by)
    writer = (df.write.mode(mode).options(**_COMMON).option("quoteAll", str(quote_all).lower())
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false"))
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)


def text_schema(names: list[str]) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


# Text written for a missing value in the star's CSV files.
STAR_NULL = "NULL"


def write_star_csv(tables: dict[str, DataFrame], root: str) -> None:
    """Write each table as a header CSV folder ``<root>/<name>``, replacing an
    earlier one. Missing values are written as ``NULL``, booleans as
    ``true``/``false``, integers in decimal."""
    for name, df in tables.items():
        write_csv(df, f"{root.rstrip('/')}/{name}", null_value=STAR_NULL, quote_all=True)
