"""Tests that each query with an equivalent SQL statement matches its result and that generated IDs are valid."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartwheel.catalog import all_queries
from cartwheel.plans import queries as plans
from cartwheel.statements import has_sql_statement
from cartwheel.streaming import queries as streaming
from tests.support.comparing import (
    assert_matches_but_for_new_ids,
    assert_matches_statement,
)
from tests.support.fixtures import LARGE_INPUT_CONF, get_sample_dir

ID_GENERATING_PLANS = [
    plans.build_dim_event,
    plans.build_dim_user,
    plans.build_dim_brand,
    plans.merge_dim_event,
    plans.merge_dim_user,
    plans.merge_dim_brand,
    plans.bootstrap_star,
    plans.refresh_star,
    plans.refresh_star_null_safe,
    plans.rebuild_star_by_drop,
    streaming.stream_refresh_star,
]
QUERIES_WITH_SQL = [
    query for query in all_queries().values() if has_sql_statement(query)
]

MAX_CONCURRENT_COMPARISONS = 5


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, empty_dir):
    """Submit the selected comparisons to a thread pool, since each runs small sequential jobs that leave most cores idle."""
    large_input_spark = spark.newSession()
    for key, value in LARGE_INPUT_CONF.items():
        large_input_spark.conf.set(key, value)
    inputs = {
        "sample": (spark, get_sample_dir("sf0.01")),
        "odd": (large_input_spark, odd_dir),
        "empty": (spark, empty_dir),
    }

    def compare_with_sql(query, tables):
        assert_matches = (
            assert_matches_but_for_new_ids
            if query in ID_GENERATING_PLANS
            else assert_matches_statement
        )
        assert_matches(*inputs[tables], query)

    pool = ThreadPoolExecutor(MAX_CONCURRENT_COMPARISONS)
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    yield {
        test: pool.submit(compare_with_sql, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_statement(request, comparisons, query, tables):
    comparisons[request.node].result()
