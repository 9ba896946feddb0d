"""Reading the seven movie sources from Parquet."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcube.sources.schemas import SOURCE_NAMES, SOURCE_SCHEMAS


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind columns by name and cast them to the declared types.

    Extra columns are dropped and the declared order is restored, so a
    source whose columns arrive in another order still lines up.
    """
    if [(f.name, f.dataType) for f in df.schema.fields] == \
            [(f.name, f.dataType) for f in schema.fields]:
        return df
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def read_source(spark: SparkSession, source_dir: str, name: str,
                infer_schema: bool = False) -> DataFrame:
    """One source table, ``<source_dir>/<name>.parquet``, with its declared schema.

    Parquet binds the declared columns by name and would read an absent one as
    null, so the files' own schema is compared first: a missing column raises
    an error. With ``infer_schema`` each declared column is cast from the
    stored one, which also accepts narrower stored types.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    stored = spark.read.parquet(path)
    missing = [c for c in SOURCE_SCHEMAS[name].fieldNames() if c not in stored.columns]
    if missing:
        raise ValueError(f"source {name} at {path} lacks columns {missing}; it has {stored.columns}")
    if infer_schema:
        return conform(stored, SOURCE_SCHEMAS[name])
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)


def read_sources(spark: SparkSession, source_dir: str,
                 names: tuple[str, ...] = SOURCE_NAMES) -> dict[str, DataFrame]:
    """The named source tables as lazy DataFrames keyed by source name."""
    return {name: read_source(spark, source_dir, name) for name in names}


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                 concurrent_jobs: int = 4) -> DataFrame:
    """Write each table as Parquet to ``<root>/<name>``, replacing an earlier
    one, and return ``table_name`` and ``row_count`` of what was written.

    The writes are independent Spark jobs, submitted from up to
    ``concurrent_jobs`` threads so that small tables do not leave the
    cluster idle while a large one runs.
    """
    root = root.rstrip("/")

    def write(name: str) -> None:
        tables[name].write.mode("overwrite").parquet(f"{root}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        for future in [pool.submit(write, name) for name in tables]:
            future.result()
    counts = [spark.read.parquet(f"{root}/{name}")
              .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
