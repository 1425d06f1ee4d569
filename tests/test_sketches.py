"""Tests that sketch estimates stay within their error bounds of the exact values."""

from cartwheel.sketches import estimates, queries
from cartwheel.sources.tables import landed_events
from tests.support.comparing import connect_duckdb
from tests.support.fixtures import get_sample_dir


def fetch_estimates_with_exact_values(spark, data_dir, query, sql):
    return (
        connect_duckdb(data_dir, result=query(spark, data_dir).toArrow())
        .execute(sql)
        .fetchall()
    )


def test_approx_brand_reach_is_within_five_percent(spark, data_dir):
    sql = """SELECT r.users, t.users, r.level = IF(t.week IS NULL, 'all', 'week') FROM result r FULL JOIN (
            SELECT brand, date_trunc('week', event_time)::DATE AS week, count(DISTINCT user_id) AS users
            FROM landed_events WHERE brand IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
            GROUP BY GROUPING SETS ((brand, week), (brand))
        ) t ON r.brand = t.brand AND r.week_start IS NOT DISTINCT FROM t.week"""
    for estimate, exact, level_matches in fetch_estimates_with_exact_values(
        spark, data_dir, queries.approx_brand_reach, sql
    ):
        assert level_matches
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_reach_sketches_merge_overlapping_loads(spark, warehouse):
    events_df = landed_events(spark, get_sample_dir("sf0.001"))
    for load_filter in ("drop_no <= 3", "drop_no >= 2"):
        estimates.update_reach_sketches(warehouse, events_df.filter(load_filter))
    merged_df = estimates.estimate_reach(warehouse.table(estimates.REACH_SKETCHES))
    assert set(merged_df.collect()) == set(
        queries.approx_brand_reach(spark, get_sample_dir("sf0.001")).collect()
    )


def test_approx_quantiles_are_observed_prices_within_half_percent_rank_error(
    spark, data_dir
):
    sql = """SELECT percent, facts, count(*), count_if(f.price < r.price), count_if(f.price <= r.price)
        FROM result r FULL JOIN (
            SELECT unnest([category_id, NULL]) AS category, price
            FROM stored_fact_price WHERE category_id IS NOT NULL AND price IS NOT NULL
        ) f ON f.category IS NOT DISTINCT FROM r.category_id GROUP BY category, percent, facts"""
    rows = fetch_estimates_with_exact_values(
        spark, data_dir, queries.approx_price_quantiles, sql
    )
    assert sorted(row[0] for row in rows) == sorted(
        [5, 25, 50, 75, 95, 99] * (len(rows) // 6)
    )
    for (
        percentile,
        fact_count,
        exact_fact_count,
        count_below,
        count_at_or_below,
    ) in rows:
        assert fact_count == exact_fact_count
        assert count_below < count_at_or_below
        assert count_below <= fact_count * (percentile + 0.5) / 100
        assert count_at_or_below >= fact_count * (percentile - 0.5) / 100


def test_approx_heavy_keys_finds_all_heavy_hitters_and_excludes_rare_keys(
    spark, data_dir
):
    sql = """SELECT estimated_rows, exact, (SELECT count(*) FROM landed_events) FROM result FULL JOIN (
            SELECT column_name, key_value, count(*) AS exact
            FROM (SELECT COLUMNS('_id|session|brand')::VARCHAR FROM landed_events)
            UNPIVOT (key_value FOR column_name IN (COLUMNS(*))) GROUP BY ALL
        ) USING (column_name, key_value)"""
    for estimate, exact, total_rows in fetch_estimates_with_exact_values(
        spark, data_dir, queries.approx_heavy_keys, sql
    ):
        if estimate is None:
            assert exact < 0.01 * total_rows
        else:
            assert exact >= 0.005 * total_rows
            assert abs(estimate - exact) <= 0.005 * total_rows


def test_session_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    sql = """SELECT maybe_stored, (user_id, user_session) IN (SELECT (user_id, user_session) FROM stored_dim_user)
        FROM result FULL JOIN (
            SELECT DISTINCT user_id, user_session FROM landed_events
            WHERE user_id IS NOT NULL AND user_session IS NOT NULL
        ) USING (user_id, user_session)"""
    rows = fetch_estimates_with_exact_values(
        spark, data_dir, queries.approx_known_session_filter, sql
    )
    assert all(maybe_stored is True for maybe_stored, is_stored in rows if is_stored)
    absent_key_results = [
        maybe_stored for maybe_stored, is_stored in rows if not is_stored
    ]
    assert sum(absent_key_results) <= 0.02 * len(absent_key_results) + 5
