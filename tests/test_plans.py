"""Query plans use predicate pushdown and column pruning, and join large tables by key within the JVM."""

import re

import pytest

from cartwheel.behaviour import queries as behaviour
from cartwheel.operators.merge import prune_by_bloom_filter
from cartwheel.quality import queries as quality
from cartwheel.reports import queries as reports
from cartwheel.sources.scratch import materialize
from tests.support.fixtures import ids, get_sample_dir

# Queries with no intermediate materialization, so a single physical plan shows all of their work.
SINGLE_PLAN_QUERIES = [
    behaviour.abandoned_carts,
    behaviour.assign_visit_numbers,
    behaviour.ordered_funnel,
    behaviour.peak_user_event_rate,
    behaviour.session_summary,
    quality.dimension_duplicate_keys,
    quality.fact_orphan_keys,
    quality.landing_column_profile,
    quality.product_row_numbers,
    quality.raw_schema_inference,
    quality.reconcile_landing_with_star,
    reports.category_brand_conversion,
    reports.product_price_history,
    reports.revenue_calendar_rollup,
    reports.weekly_cohort_retention,
]


@pytest.fixture
def plan_of(spark, as_if_large, capsys):
    def explain_query(query):
        query(spark, get_sample_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def get_scanned_columns(plan):
    return sorted(
        re.findall(r"(\w+):", fields)
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    )


@pytest.mark.parametrize("query", SINGLE_PLAN_QUERIES)
def test_large_tables_avoid_broadcasts_cross_joins_single_partitions_and_python_udfs(
    plan_of, query
):
    assert not re.findall(
        "Broadcast|CartesianProduct|SinglePartition|EvalPython", plan_of(query)
    )


def test_sales_report_pushes_down_purchase_filter_and_prunes_columns(plan_of):
    plan = plan_of(reports.top_products_per_category)
    assert "EqualTo(event_type,purchase)" in plan
    assert get_scanned_columns(plan) == [
        ["event_id", "event_type", "event_time"],
        ["event_id", "product_id", "category_id", "price"],
    ]


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 5, Partial", plan_of(reports.top_products_per_category)
    )


def test_bloom_filter_prunes_large_merge_target_before_shuffle(spark, as_if_large):
    target_df = materialize(spark.range(200_000))
    source_df = materialize(spark.range(0, 200_000, 1000))
    candidate_ids = ids(prune_by_bloom_filter(target_df, source_df, ["id"]))
    assert set(ids(source_df)) <= set(candidate_ids)
    assert len(candidate_ids) < 300
