"""Tests that every job with a DuckDB reference query returns the same result as that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from fareband.cli import Job, all_jobs
from tests.support import assert_same_rows, run_sql


def get_reference_sql(job: Job) -> str | None:
    """Return the SQL constant named after the job from its sibling ``*_sql`` module, or None if missing."""
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


every_job = pytest.mark.parametrize(
    "job",
    [
        pytest.param(job, id=name)
        for name, job in all_jobs().items()
        if get_reference_sql(job)
    ],
)


@every_job
def test_matches_sql_on_sample_data(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir), run_sql(data_dir, get_reference_sql(job)))


@every_job
def test_matches_sql_on_edge_case_rows(spark, awkward_dir, job):
    expected = run_sql(awkward_dir, get_reference_sql(job))
    assert expected.num_rows > 0
    assert_same_rows(job(spark, awkward_dir), expected)


@every_job
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_same_rows(job(spark, empty_dir), run_sql(empty_dir, get_reference_sql(job)))


@every_job
@pytest.mark.usefixtures("nothing_is_small")
def test_matches_sql_on_large_table_code_paths(spark, awkward_dir, job):
    assert_same_rows(
        job(spark, awkward_dir), run_sql(awkward_dir, get_reference_sql(job))
    )
