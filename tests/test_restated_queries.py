"""Test that every query with a reference SQL implementation matches it."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from counterweight.plans import sql
from tests.expected import assert_same_rows


@pytest.fixture(scope="module", autouse=True)
def run_selected_queries_side_by_side(request, result):
    """Run the selected queries concurrently.

    Planning dominates the runtime of small queries, so this saves minutes. Failures surface in each query's own test.
    """
    selected_tests = (
        item
        for item in request.session.items
        if item.originalname == "test_query_agrees_with_its_sql"
    )
    with ThreadPoolExecutor(4) as pool:
        for item in selected_tests:
            pool.submit(result, item.callspec.params["name"])


def test_standalone_sql_requires_only_input_tables(restated):
    assert_same_rows(
        restated.query(sql.build_standalone_query("valuation_grid")),
        restated["valuation_grid"],
    )
