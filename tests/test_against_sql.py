"""Every batch job against its DuckDB statement, on the sample tables and the odd copy."""

from __future__ import annotations

import pytest

from kassa.plans import jobs, oracle
from tests import compare

BATCH_QUERIES = sorted(n for n in oracle.ORACLE_SQL if hasattr(jobs, f"{n}_job"))


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return compare.duck(folder)


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_job_matches_sql(spark, folder, con, name):
    df = getattr(jobs, f"{name}_job")(spark, folder)
    cols = df.columns
    compare.assert_same(compare.spark_rows(df, cols),
                        compare.duck_rows(con, oracle.ORACLE_SQL[name], cols))


def test_reject_positions_match_sql(spark, folder, con):
    df = jobs.decode_rejects_job(spark, folder)
    cols = ["partition", "offset", "value_text"]
    compare.assert_same(compare.spark_rows(df, cols),
                        compare.duck_rows(con, oracle.DECODE_REJECT_POSITIONS_SQL, cols))
