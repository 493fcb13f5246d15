"""Compare each query's result with its reference SQL.

Small queries leave most cores idle, so the comparisons in each test class run concurrently and each
test waits on its own future.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.stated_queries import QUERY_SQL_PAIRS
from tests.support import assert_matches_sql, data_dir, plans_of_large_data

SQL_BY_QUERY = dict(QUERY_SQL_PAIRS)

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


def compare_selected_queries(request, spark, input_dir):
    """Yield a dict mapping each query selected in this test run to a future of its matching row count."""

    def compare_with_sql(query):
        return assert_matches_sql(
            query(spark, input_dir), SQL_BY_QUERY[query], input_dir
        )

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(3)
    yield {query: pool.submit(compare_with_sql, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def on_sample_data(request, spark):
    yield from compare_selected_queries(request, spark, data_dir("sf0.01"))


@pytest.fixture(scope="class")
def on_awkward_data(request, spark, awkward_dir):
    with plans_of_large_data(spark):
        yield from compare_selected_queries(request, spark, awkward_dir)


class TestSampleData:
    @parametrize_queries
    def test_query_matches_reference_sql(self, on_sample_data, query):
        assert on_sample_data[query].result() > 0


class TestAwkwardDataWithThePlansOfLargeData:
    @parametrize_queries
    def test_query_matches_reference_sql(self, on_awkward_data, query):
        assert on_awkward_data[query].result() > 0
