"""Test that every query with a reference SQL statement returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import eventmart
from eventmart.cli import discover_queries
from eventmart.statements import load_statement
from tests.compare import assert_same_table, run_sql

QUERIES = discover_queries()
SQL_QUERIES = sorted(
    (path.parts[-3], path.stem)
    for path in Path(eventmart.__file__).parent.glob("*/sql/*.sql")
    if path.stem in QUERIES
)


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, awkward_dir):
    """Submit the selected queries up front and yield their futures, keyed by test name.

    The queries run concurrently because they spend most of their time waiting on small datasets.
    """
    folders = {"sample": sample_dir("sf0.001"), "awkward": awkward_dir}

    def run_query(package: str, name: str, tables: str):
        return QUERIES[name](spark, folders[tables]).toArrow(), folders[tables]

    pool = ThreadPoolExecutor(4)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    yield {
        item.name: pool.submit(run_query, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize(("package", "name"), SQL_QUERIES)
def test_query_matches_reference_sql(request, results, package, name, tables):
    actual, folder = results[request.node.name].result()
    assert_same_table(actual, run_sql(folder, load_statement(package, name)))
