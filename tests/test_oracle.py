"""Each job against its DuckDB statement, on the sf0.01 tables and on the odd-rows copy."""

import os

import pytest

from deskpulse.plans import queries
from deskpulse.plans.oracle import compare, statements
from tests.conftest import data_folder

STATEMENTS = statements()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, name, folder):
    path = data_folder(folder)
    if not os.path.exists(os.path.join(path, "tickets.parquet")):
        pytest.skip(f"no tables in {path}")
    job = getattr(queries, name)
    s_cols, d_cols, only_spark, only_sql = compare(spark, path, job, STATEMENTS[name])
    assert s_cols == d_cols
    assert not only_spark, only_spark[:3]
    assert not only_sql, only_sql[:3]
