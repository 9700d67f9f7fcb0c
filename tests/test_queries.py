"""Check each query against its reference SQL statement, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from skyledger.plans.catalog import discover_queries
from skyledger.plans.statements import list_statement_names
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_names()]


@pytest.fixture(scope="module")
def outcomes():
    return {}


@pytest.fixture
def run(request, outcomes):
    """Return a function that gets a query's result as an Arrow table.

    Small jobs leave most cores idle, so the queries of a parametrized test run concurrently.
    """
    test_name = request.node.originalname
    cases = [
        item for item in request.session.items if item.function is request.function
    ]
    query_names = [case.callspec.params["name"] for case in cases]

    def execute_query(name, network):
        return QUERIES[name](network.spark, network.folder).toArrow()

    def get_result(name, network):
        if test_name not in outcomes:
            with ThreadPoolExecutor(4) as pool:
                outcomes[test_name] = {
                    query: pool.submit(execute_query, query, network)
                    for query in query_names
                }
        return outcomes[test_name][name].result()

    return get_result


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_network(run, name, sample):
    assert_matches_sql(run(name, sample), name, sample.folder)


@pytest.mark.parametrize(
    "name",
    [
        "resent_messages",
        "stuck_sensors",
        "pressure_tendency",
        "rain_events_with_charts",
        "daily_climate_summary",
        "multisensor_anomaly_scores",
    ],
)
def test_query_matches_sql_with_large_table_strategies(run, name, awkward, as_if_huge):
    as_if_huge()
    assert_matches_sql(run(name, awkward), name, awkward.folder)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(run, name, empty):
    assert run(name, empty).num_rows == 0
