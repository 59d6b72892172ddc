"""Tests that every job with an exact result matches its reference SQL query."""

import pytest

from tests.compare import assert_matches_sql
from thermoscope.plans import jobs
from thermoscope.plans.sql import load_statements


@pytest.mark.parametrize("job", load_statements())
@pytest.mark.parametrize("tables", ["awkward", "empty", "export"])
def test_job_matches_reference_sql(spark, request, tables, job):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    assert_matches_sql(jobs()[job](spark, data_dir), job, data_dir)
