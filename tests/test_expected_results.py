"""Compare named queries with their reference SQL on typical, edge-case and empty datasets."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, comparable, run_sql
from tripmart.plans import named_queries
from tripmart.plans.expected import expected_sql

QUERIES = named_queries()
EXPECTED = expected_sql()

ORDERED_QUERIES = {
    "daily_revenue_rollup",
    "busiest_hours",
    "airport_weekend_nights",
    "payment_mix",
    "revenue_pareto",
    "top_day_zones",
    "trip_drill_through",
    "half_month_change",
    "revenue_by_day",
    "trips_by_hour",
    "avg_value_by_hour",
    "revenue_concentration",
    "airport_value_pivot",
    "borough_change",
}


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param).folder


@pytest.fixture(scope="module")
def results(request, spark, folder) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query_returns_what_is_expected
    )

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, folder).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_what_is_expected(name, folder, results):
    """Queries without reference SQL only need to run; their module's tests cover invariants."""
    actual = results[name].result()
    if name not in EXPECTED:
        return
    expected = run_sql(folder, EXPECTED[name])

    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    actual_rows = actual.to_pylist()
    expected_rows = expected.to_pylist()
    assert_same_rows(actual_rows, expected_rows)
    if name in ORDERED_QUERIES:
        assert list(map(comparable, actual_rows)) == list(
            map(comparable, expected_rows)
        )


def test_all_reference_sql_has_a_named_query():
    assert EXPECTED.keys() <= QUERIES.keys()


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
