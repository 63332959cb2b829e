"""Tests that each built-in job with an exact result matches its reference SQL query."""

from importlib import import_module

import pytest

from coembed.cli import get_builtin_jobs
from tests.support import assert_same_table, run_sql


def _jobs_with_sql():
    for name, job in get_builtin_jobs().items():
        if sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None):
            yield pytest.param(job, sql, id=name)


pytestmark = pytest.mark.parametrize(("job", "sql"), list(_jobs_with_sql()))


def test_matches_sql_on_generated_data(spark, tiny_dir, job, sql):
    assert_same_table(job(spark, tiny_dir), run_sql(tiny_dir, sql))


@pytest.mark.usefixtures("large_plans")
def test_matches_sql_on_edge_cases_with_large_table_plans(spark, awkward_dir, job, sql):
    assert_same_table(job(spark, awkward_dir), run_sql(awkward_dir, sql))


def test_matches_sql_on_empty_tables(spark, empty_dir, job, sql):
    assert_same_table(job(spark, empty_dir), run_sql(empty_dir, sql))
