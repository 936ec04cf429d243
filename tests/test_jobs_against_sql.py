"""Tests that each job with a reference SQL query returns the same rows as that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import append_table_file, assert_matches_sql
from tickloom.cli import JOBS
from tickloom.sources.schemas import INPUT_TABLES

REFERENCE_SQL = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
}


def job_futures(request, spark, data_dir: str) -> Iterator[dict[str, Future]]:
    """Run the selected tests' jobs in a thread pool, since a single job leaves most cores idle."""
    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    job_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    yield from job_futures(request, spark, data_dir)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("empty")
    for table_name in INPUT_TABLES:
        append_table_file(base_dir, table_name, [])
    return str(base_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_tables):
    yield from job_futures(request, spark, empty_tables)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_reference_sql(results, data_dir, name):
    assert assert_matches_sql(results[name].result(), REFERENCE_SQL[name], data_dir) > 0


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(empty_results, empty_tables, name):
    result = empty_results[name].result()
    if name in REFERENCE_SQL:
        assert_matches_sql(result, REFERENCE_SQL[name], empty_tables)
    else:
        assert result.num_rows == 0
