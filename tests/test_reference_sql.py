"""Each job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from careplan import jobs, oracle
from compare import diff


@pytest.mark.parametrize("name", sorted(oracle.FILES))
def test_job_matches_reference_sql(spark, sf001, name):
    sql = oracle.statements()[name]
    result = getattr(jobs, name)(spark, sf001)
    problem = diff(result, sf001, sql)
    assert problem is None, problem
