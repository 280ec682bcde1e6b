"""Every query with a reference SQL statement matches DuckDB's result for that statement."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from posmart.queries.catalog import get_named_queries
from posmart.queries.statements import load_statements
from tests.sql_check import assert_same_rows, run_sql

QUERIES = get_named_queries()
STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected queries, run concurrently because a small query leaves most cores idle."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    cases = [
        (case["name"], request.getfixturevalue(f"{case['extract']}_extract"))
        for case in selected_params
    ]

    def run_query(name, extract_dir):
        return QUERIES[name](session, extract_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("extract", ["empty", "awkward", "small"], indirect=True)
def test_query_matches_reference_sql(results, extract, name):
    assert_same_rows(
        results[name, extract].result(), run_sql(STATEMENTS[name], extract)
    )


def test_docs_list_exactly_the_named_queries():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", docs_text, re.MULTILINE)) == sorted(
        QUERIES
    )
