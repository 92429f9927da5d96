"""Every job with reference SQL returns the same rows as DuckDB on the given tables."""

import pytest

from biomecast import entrypoints as ep
from biomecast.oracle import oracle_queries
from compare import duckdb_over, frames_equal

SQL = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_dir, folder, name):
    base = f"{data_dir}/{folder}"
    want = duckdb_over(base).execute(SQL[name]).df()
    got = getattr(ep, name)(spark, base).toPandas()
    assert frames_equal(got, want) is None, frames_equal(got, want)
