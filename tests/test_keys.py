"""Row numbers stay dense when files are split differently between two reads."""

from pyspark.sql import functions as F

from starcube.operators.constraints import key_groups
from starcube.operators.keys import numbered
from starcube.session import scratch_path


def assert_dense(df, rows):
    assert df.agg(F.count("n"), F.countDistinct("n"), F.min("n"), F.max("n")).first() == (rows, rows, 1, rows)


def test_numbers_do_not_depend_on_file_splits(spark):
    path = scratch_path(spark, "splits")
    spark.range(0, 60_000, numPartitions=7).write.option("parquet.block.size", 20_000).parquet(path)
    key = "spark.sql.leafNodeDefaultParallelism"
    try:
        spark.conf.set(key, "2")
        out = numbered(spark.read.parquet(path), "n")
        spark.conf.set(key, "40")
        assert_dense(out, 60_000)
        again = numbered(spark.read.parquet(path), "n").collect()
        spark.conf.set(key, "3")
        assert sorted(again) == sorted(out.collect())
    finally:
        spark.conf.unset(key)


def test_filtered_and_in_memory_rows_are_dense_too(spark):
    path = scratch_path(spark, "filtered")
    spark.range(0, 1000, numPartitions=3).write.parquet(path)
    assert_dense(numbered(spark.read.parquet(path).where("id % 3 = 0"), "n"), 334)
    twice = spark.read.parquet(path).union(spark.read.parquet(path))
    assert_dense(numbered(twice, "n"), 2000)
    assert_dense(numbered(spark.range(0, 50, numPartitions=4), "n"), 50)
    assert numbered(spark.range(0), "n").collect() == []


def test_rows_multiplied_to_the_same_total_are_dense(spark):
    path = scratch_path(spark, "exploded")
    spark.range(0, 3, numPartitions=1).write.parquet(path)
    rows = spark.read.parquet(path)
    # Drops one row and doubles another, so the total stays the same.
    assert_dense(numbered(rows.select(F.explode(F.expr("array_repeat(id, cast(id as int))"))), "n"), 3)
    assert_dense(numbered(rows, "n"), 3)


def test_key_counts_keep_their_partitions(spark):
    groups = key_groups(spark.range(100), ["id"])
    assert groups.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
