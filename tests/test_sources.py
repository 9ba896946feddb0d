"""Sources are bound by name, and a missing column is an error."""

import pytest

from starcube.plans import jobs
from starcube.session import scratch_path
from starcube.sources.csv import write_star_csv


def test_renamed_column_is_refused(spark, data_dir):
    root = scratch_path(spark, "renamed")
    movies = spark.read.parquet(f"{data_dir}/sf0.001/movies.parquet")
    movies.withColumnRenamed("primaryTitle", "title").write.parquet(f"{root}/movies.parquet")
    with pytest.raises(ValueError, match="movies.*primaryTitle"):
        jobs.build_dim_movie(spark, root)


def test_sql_reads_only_the_columns_it_names(spark, data_dir):
    out = jobs.sql_query(spark, f"{data_dir}/sf0.001", "SELECT titleType, count(*) FROM DimMovie GROUP BY 1")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<tconst:string,titleType:string>" in plan


def test_star_csv_quotes_edge_spaces(spark):
    root = scratch_path(spark, "quoted")
    write_star_csv({"T": spark.createDataFrame([(" edge ",)], "k string")}, root)
    assert {r.value for r in spark.read.text(f"{root}/T").collect()} == {'"k"', '" edge "'}


def test_rebuild_job_is_refused_without_a_request(spark, data_dir):
    with pytest.raises(ValueError):
        jobs.rebuild_warehouse(spark, f"{data_dir}/sf0.001")
