"""Check that every job with a reference SQL query matches its result and has a scalable query plan."""

import inspect

import pytest

from farelens.cli import jobs
from tests.builders import to_arrow_table, copy_tables
from tests.compare import assert_matches_sql, assert_scalable_plans

JOBS = jobs()
SQL_BY_JOB = {
    name: getattr(inspect.getmodule(job), f"{name.upper()}_SQL")
    for name, job in JOBS.items()
    if hasattr(inspect.getmodule(job), f"{name.upper()}_SQL")
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, odd, name):
    with assert_scalable_plans(spark):
        assert_matches_sql(JOBS[name](spark, odd), odd, SQL_BY_JOB[name])


@pytest.fixture(scope="module")
def no_tickets(small, tmp_path_factory):
    return copy_tables(
        small, tmp_path_factory.mktemp("no_tickets"), tickets=to_arrow_table([])
    )
