"""Compare every exact-result query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import Future

import pytest

from tests.comparing import assert_matches_sql
from tillwise.cli import named_queries
from tillwise.queries import list_queries_with_sql

STORES = ("sample_store", "awkward_store", "empty_store")

# Read the edge-case tables in a time zone far from UTC, across a daylight saving time transition.
SPARK_CONF_BY_STORE = {
    "awkward_store": {"spark.sql.session.timeZone": "America/Los_Angeles"}
}


@pytest.fixture(scope="module")
def results(request, configured, background, stores) -> dict[tuple[str, str], Future]:
    """Submit this module's selected cases in test execution order and return their futures."""
    sessions = {
        store: configured(SPARK_CONF_BY_STORE.get(store, {})) for store in STORES
    }
    queries = named_queries()

    def run_query(query: str, store: str, store_dir: str):
        return queries[query](sessions[store], store_dir).toArrow()

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [item.callspec.params for item in selected]
    return {
        (case["query"], case["store"]): background.submit(
            run_query, case["query"], case["store"], stores[case["store"]]
        )
        for case in cases
        if case["store"] in stores
    }


@pytest.mark.parametrize("store", STORES)
@pytest.mark.parametrize("query", list_queries_with_sql())
def test_query_matches_reference_sql(request, results, query, store):
    store_dir = request.getfixturevalue(store)
    assert_matches_sql(results[query, store].result(), query, store_dir)
