"""Tests that every job with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from factorloom.plans.catalog import all_jobs, sql_definition
from tests.helpers import assert_same_table, configured, run_sql

JOBS = {name: job for name, job in all_jobs().items() if sql_definition(job)}

parametrize_jobs = pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)


def assert_matches_sql(spark, job, data_dir):
    expected = run_sql(sql_definition(job), data_dir)
    assert expected.num_rows > 0
    assert_same_table(job(spark, data_dir).toArrow(), expected)


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, job, sample_dir):
    assert_matches_sql(spark, job, sample_dir)


@parametrize_jobs
def test_matches_sql_on_edge_cases_with_large_table_plans_in_non_utc_zone(
    spark, job, awkward_dir, large_table_plans
):
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_matches_sql(spark, job, awkward_dir)


@parametrize_jobs
def test_schema_matches_sql_on_empty_tables(spark, job, empty_dir):
    actual = job(spark, empty_dir).toArrow()
    expected = run_sql(sql_definition(job), empty_dir)
    assert_same_table(actual.slice(0, 0), expected.slice(0, 0))
