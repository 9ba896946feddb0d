"""CSV sinks and scans keep text exact."""

from pyspark.sql import functions as F

from starcube.session import ensure_checkpoint_dir, scratch_path
from starcube.sources.csv import read_csv, read_csv_in_order, read_csv_text, write_csv
from starcube.sources.schemas import schema

# Made-up values that stress quoting: commas, doubled quotes, backslashes,
# edge spaces, line breaks, non-ASCII text, empty text and null.
AWKWARD = [
    (1, 'x,"y"', '["Dr. \\"Doc\\" Rell"]'),
    (2, " lead", "trail "),
    (3, "multi\nline", "tab\there"),
    (4, "Ñandú 한국 Ελλάδα", ""),
    (5, None, "\\N"),
    (6, "NULL", "  "),
]


def test_round_trip_keeps_every_value(spark):
    df = spark.createDataFrame(AWKWARD, "id int, a string, b string")
    path = scratch_path(spark, "csv-test")
    write_csv(df, path)
    back = read_csv(spark, path, schema("b STRING, id INT, a STRING"))
    assert back.columns == ["b", "id", "a"]
    assert sorted(back.select("id", "a", "b").collect()) == sorted(df.collect())


def test_result_order_survives_in_one_file(spark):
    ensure_checkpoint_dir(spark)
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("v")).orderBy(F.desc("v"))
    path = scratch_path(spark, "csv-order")
    write_csv(df, path, single_file=True)
    back = read_csv_in_order(spark, path, schema("v BIGINT")).collect()
    assert [r.position for r in back] == list(range(1, 501))
    assert [r.v for r in sorted(back, key=lambda r: r.position)] == list(range(499, -1, -1))


def test_star_csv_writes_null_marker(spark):
    from starcube.sources.csv import write_star_csv
    df = spark.createDataFrame([("a", None, True), ("b", 3, None)], "k string, n int, f boolean")
    root = scratch_path(spark, "star-csv-test")
    write_star_csv({"T": df}, root)
    assert sorted(tuple(r) for r in read_csv_text(spark, f"{root}/T").collect()) == [
        ("a", "NULL", "true"), ("b", "3", "NULL")]
