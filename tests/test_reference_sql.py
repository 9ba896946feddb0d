"""Every job that has a reference statement returns the statement's rows."""

import pytest

from starcube.plans import jobs, reference_sql
from tests.oracle import assert_same_rows, duckdb_rows

NAMES = reference_sql.names()

# A rebuild drops the warehouse, so it has to be asked for.
REQUESTS = {"rebuild_warehouse": {"drop": True}}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    source_dir = f"{data_dir}/{scale}"
    job = getattr(jobs, name)
    result = job(spark, source_dir, **REQUESTS.get(name, {}))
    cols, expected = duckdb_rows(reference_sql.load(name), source_dir)
    assert result.columns == cols
    actual = [tuple(r) for r in result.collect()]
    assert_same_rows(actual, expected)
