"""Jobs against their reference SQL, run by DuckDB over the same landed tables."""

import pytest
from compare import assert_same

from tidewatch.plans import jobs
from tidewatch.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, SQL[name])
