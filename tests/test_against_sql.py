"""Test that every job with a reference SQL query returns the same rows as that query."""

import pytest

from tests.support import assert_same_rows
from tillstream.plans import sql
from tillstream.plans.catalog import discover_jobs


@pytest.mark.parametrize("name", sql.list_query_names())
def test_job_matches_reference_sql(data, name):
    expected = data.expected(name)
    assert expected, "the dataset gives this job nothing to find"
    assert_same_rows(data.run(discover_jobs()[name]), expected)
