"""Tests that compare each named query with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ratemill.catalogue import discover_queries
from ratemill.statements import statement
from tests.builders import write_tables
from tests.compare import assert_same_table, run_sql

QUERIES = discover_queries()

# Approximate queries and fitted models; test_sketches and test_models verify their guarantees.
QUERIES_WITHOUT_SQL = {
    "change_quantiles_approx",
    "common_factor",
    "distinct_rates_approx",
    "large_move_model",
    "series_clusters",
    "volatility_forecast",
    "volatility_regimes",
}
SQL_NAME_OVERRIDES = {
    "serving_export": "rates_with_change",
    "parse_rejects": "reject_reasons",
}
QUERIES_WITH_SQL = sorted(set(QUERIES) - QUERIES_WITHOUT_SQL)


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["awkward_data", "sample_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, request, data_dir):
    """Map each query under test to a future; the data is small enough to run them concurrently."""
    test_items = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in test_items)

    def run_query(name):
        # Whitespace and key order in `raw` are unspecified, so test_parsing compares it as JSON.
        return QUERIES[name](spark.newSession(), data_dir).drop("raw").toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_sql(statement(SQL_NAME_OVERRIDES.get(name, name)), data_dir)
    assert_same_table(results[name].result(), expected)


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_approximate_and_model_queries_handle_empty_input(spark, empty_data, name):
    expected = [("all", 0, 0, 0)] if name == "distinct_rates_approx" else []
    assert QUERIES[name](spark, empty_data).collect() == expected
