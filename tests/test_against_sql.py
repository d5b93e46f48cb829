"""Parity tests: every query with a SQL equivalent must match DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from creditloom.operators.splitting import SplitError
from creditloom.plans.catalog import QUERIES
from creditloom.plans.sql import render_statement, statement_names
from tests.support import (
    CLUSTER_LIKE_CONFIG,
    assert_same_rows,
    run_sql,
    session_settings,
)

_BOOK_CONFIGS = {
    "awkward_book": CLUSTER_LIKE_CONFIG,
    "small_book": {},
    "uniform_book": {},
    "blank_book": {"spark.sql.ansi.enabled": "false"},
    "empty_book": {},
}


def selected_query_names(request) -> list[str]:
    """Return the queries selected for this run, so ``-k`` does not wait for deselected ones."""
    tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    return sorted({test.callspec.params["name"] for test in tests})


@pytest.fixture(scope="module", params=_BOOK_CONFIGS)
def comparisons(request, spark):
    """Compare each selected query with DuckDB on one loan book and return futures by query name.

    Comparisons run concurrently because no single query saturates the cores.
    """
    data_dir = request.getfixturevalue(request.param)

    def compare(name):
        if (request.param, name) == ("empty_book", "split_class_weights"):
            with pytest.raises(SplitError, match="two rows or more"):
                QUERIES[name](spark, data_dir)
        else:
            assert_same_rows(
                QUERIES[name](spark, data_dir),
                run_sql(data_dir, render_statement(name)),
            )

    with session_settings(spark, _BOOK_CONFIGS[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        return {
            name: pool.submit(compare, name) for name in selected_query_names(request)
        }


@pytest.mark.parametrize("name", statement_names())
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
