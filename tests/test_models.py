"""Models have no reference query, so check deterministic columns against SQL and model quality against baselines."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from cartwheel.behaviour.baskets import order_lines
from cartwheel.graphs.communities import find_communities
from cartwheel.graphs.queries import product_communities
from cartwheel.models import (
    anomalies,
    brands,
    demand,
    propensity,
    queries,
    recommendations,
    vectors,
)
from cartwheel.schemas import FACT_TABLE, LANDED_SCHEMA
from cartwheel.sources.tables import landed_events, read_stored_star, table_path
from cartwheel.star import Star
from tests.support.comparing import assert_same_rows, connect_duckdb
from tests.support.fixtures import get_sample_dir
from tests.support.odd_tables import write_tables

USER_FACTS_SQL = """(
    SELECT user_id, event_type, event_time::DATE AS day, price
    FROM stored_fact_price JOIN stored_dim_event USING (event_id) JOIN stored_dim_user USING (user_sk)
    WHERE user_id IS NOT NULL
)"""

SHOPPING_SQL = """WITH shopping AS (
    SELECT user_id, product_id, event_time::DATE <= max(event_time::DATE) OVER () - 14 AS is_training
    FROM landed_events
    WHERE event_type IN ('view', 'cart', 'purchase')
        AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
), seen AS (SELECT DISTINCT user_id, product_id FROM shopping WHERE is_training)"""

CO_PURCHASES_SQL = """WITH lines AS (
    SELECT DISTINCT user_id, user_session, event_time, product_id FROM landed_events WHERE event_type = 'purchase'
), edges AS (
    SELECT x.product_id, y.product_id AS neighbour
    FROM lines x JOIN lines y USING (user_id, user_session, event_time)
    WHERE x.product_id <> y.product_id
)"""


@pytest.fixture
def large_dir() -> str:
    return get_sample_dir("sf0.1")


def run(spark, data_dir, query):
    return connect_duckdb(data_dir, result=query(spark, data_dir).toArrow())


def value(connection, sql):
    return connection.execute(sql).fetchall()[0][0]


def assert_deterministic_columns_match(connection, sql):
    expected = connection.sql(sql).to_arrow_table()
    actual = connection.sql(
        f"SELECT {', '.join(expected.column_names)} FROM result"
    ).to_arrow_table()
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_all_rows_satisfy(connection, condition):
    assert (
        value(
            connection, f"SELECT count(*) FROM result WHERE ({condition}) IS NOT TRUE"
        )
        == 0
    )


def assert_same_frames(left_df, right_df):
    assert_same_rows(left_df.toArrow().to_pylist(), right_df.toArrow().to_pylist())


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def test_propensity_scores_every_holdout_session(spark, data_dir):
    connection = run(spark, data_dir, queries.purchase_propensity)
    assert_all_rows_satisfy(connection, "score BETWEEN 0 AND 1")
    assert_deterministic_columns_match(
        connection,
        """SELECT user_id, user_session, count(*) FILTER (event_type = 'purchase') > 0 AS purchased
        FROM landed_events WHERE user_id IS NOT NULL AND user_session IS NOT NULL AND event_time IS NOT NULL
        GROUP BY user_id, user_session QUALIFY min(event_time::DATE) > max(max(event_time::DATE)) OVER () - 14""",
    )


def test_propensity_auc_meets_early_cart_count_baseline(spark, large_dir):
    sql = """SELECT score, purchased, count(*) FILTER (event_type = 'cart' AND is_early) AS carts
        FROM result JOIN (
            SELECT *, event_time <= min(event_time) OVER visit + INTERVAL 2 MINUTE AS is_early
            FROM landed_events WINDOW visit AS (PARTITION BY user_id, user_session)
        ) USING (user_id, user_session) GROUP BY user_id, user_session, score, purchased"""
    scores_pdf = run(spark, large_dir, queries.purchase_propensity).execute(sql).df()
    assert compute_auc(scores_pdf.score, scores_pdf.purchased) >= compute_auc(
        scores_pdf.carts, scores_pdf.purchased
    )


def test_propensity_has_no_leakage_from_holdout_purchases(spark):
    events_df = landed_events(spark, get_sample_dir("sf0.01"))
    holdout_purchases_df = events_df.where(
        "event_type = 'purchase' AND event_time >= '2024-03-25'"
    )
    assert_same_frames(
        propensity.score_sessions(events_df),
        propensity.score_sessions(events_df.union(holdout_purchases_df)),
    )


def test_lapse_scores_every_known_user(spark, data_dir):
    connection = run(spark, data_dir, queries.predict_user_lapse)
    assert_all_rows_satisfy(connection, "score BETWEEN 0 AND 1")
    assert_deterministic_columns_match(
        connection,
        f"""SELECT user_id, min(age) FILTER (age >= 0) AS idle_days, min(age) >= 0 AS lapsed
        FROM (SELECT user_id, max(day) OVER () - 28 - day AS age FROM {USER_FACTS_SQL}) GROUP BY 1 HAVING max(age) >= 0""",
    )


def test_lapse_auc_meets_idle_days_baseline(spark, large_dir):
    scores_pdf = queries.predict_user_lapse(spark, large_dir).toPandas()
    assert compute_auc(scores_pdf.score, scores_pdf.lapsed) >= compute_auc(
        scores_pdf.idle_days, scores_pdf.lapsed
    )


def test_star_models_do_not_train_on_facts_after_cutoff(spark):
    star = read_stored_star(spark, get_sample_dir("sf0.01"))
    holdout_df = star.table("dim_event").where(
        "event_time BETWEEN '2024-01-15' AND '2024-01-26'"
    )
    filtered_facts_df = star.facts.join(holdout_df, "event_id", "left_anti")
    filtered_star = Star(
        lambda name: filtered_facts_df if name == FACT_TABLE else star.table(name)
    )
    assert_same_frames(
        propensity.score_lapse(star).drop("lapsed"),
        propensity.score_lapse(filtered_star).drop("lapsed"),
    )
    assert_same_frames(
        demand.forecast(star).drop("actual"),
        demand.forecast(filtered_star).drop("actual"),
    )


def test_recommends_ten_unseen_products_per_user_ranked_by_score(spark, data_dir):
    connection = run(spark, data_dir, queries.recommend_products)
    assert_deterministic_columns_match(
        connection,
        f"""{SHOPPING_SQL} SELECT user_id,
            unnest(generate_series(1, least(10, (SELECT count(DISTINCT product_id) FROM seen) - count(*)))) AS place
        FROM seen GROUP BY user_id""",
    )
    valid_count_sql = f"""{SHOPPING_SQL} SELECT count(DISTINCT (user_id, product_id)) FROM (
        FROM result SEMI JOIN seen USING (product_id) ANTI JOIN seen own USING (user_id, product_id)
        QUALIFY isfinite(score) AND score = min(score) OVER (PARTITION BY user_id ORDER BY place))"""
    assert value(connection, valid_count_sql) == value(
        connection, "SELECT count(*) FROM result"
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_dir):
    connection = run(spark, large_dir, queries.recommend_products)
    baseline_sql = """(
        FROM (SELECT DISTINCT user_id FROM seen)
        CROSS JOIN (SELECT product_id, count(*) AS users FROM seen GROUP BY 1 ORDER BY 2 DESC LIMIT 500)
        ANTI JOIN seen USING (user_id, product_id)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY users DESC, product_id) <= 10)"""
    hit_count_sql = f"{SHOPPING_SQL} SELECT count(DISTINCT user_id) FROM {{}} SEMI JOIN shopping USING (user_id, product_id)"
    assert value(connection, hit_count_sql.format("result")) > 1.3 * value(
        connection, hit_count_sql.format(baseline_sql)
    )


def test_recommendations_match_exhaustive_search(spark):
    events_df = landed_events(spark, get_sample_dir("sf0.01"))
    assert_same_frames(
        *(
            recommendations.recommend(events_df, first_depth=depth)
            for depth in (12, 10**6)
        )
    )


def test_recommendations_ignore_holdout_period(spark):
    events_df = landed_events(spark, get_sample_dir("sf0.001"))
    filtered_df = events_df.where(
        "event_time NOT BETWEEN '2024-03-26' AND '2024-04-05'"
    )
    assert_same_frames(
        recommendations.recommend(events_df), recommendations.recommend(filtered_df)
    )


def test_segments_are_converged_kmeans_clusters(spark, data_dir):
    connection = run(spark, data_dir, queries.customer_segments)
    assert_deterministic_columns_match(
        connection,
        f"""SELECT user_id, count(*) FILTER (event_type = 'view') AS views,
            count(*) FILTER (event_type = 'cart') AS carts, count(*) FILTER (event_type = 'purchase') AS purchases,
            coalesce(sum(price) FILTER (event_type = 'purchase' AND price > 0), 0) AS spend
        FROM {USER_FACTS_SQL} GROUP BY user_id""",
    )
    users_pdf = connection.execute("FROM result").df()
    if len(users_pdf):
        assert set(users_pdf.segment) == {0, 1, 2, 3, 4}
        nearest_centroid_rate, unexplained_variance_ratio = compute_segment_quality(
            users_pdf
        )
        assert nearest_centroid_rate >= 0.98
        assert unexplained_variance_ratio <= 0.35


def compute_segment_quality(users_pdf: pd.DataFrame) -> tuple[float, float]:
    log_features = np.log1p(users_pdf[["views", "carts", "purchases", "spend"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(users_pdf.segment).mean().to_numpy()
    sq_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(users_pdf)), users_pdf.segment]
    return (
        assigned_sq_distances <= sq_distances.min(axis=1)
    ).mean(), assigned_sq_distances.sum() / (scaled_features.to_numpy() ** 2).sum()


@pytest.mark.parametrize("views", [[1] * 300 + [2, 3, 4, 900], [1, 1, 2], [3, 3]])
def test_low_cardinality_input_yields_one_segment_per_feature_vector(
    spark, tmp_path, views
):
    timestamp = datetime(2024, 1, 1)
    tables_dir = write_tables(
        tmp_path,
        stored_dim_event=[(1, "view", timestamp, 2024, 1, 1, 1, timestamp)],
        stored_dim_user=[
            (user_id, user_id, "token", timestamp) for user_id in range(len(views))
        ],
        stored_fact_price=[
            (1, 1, 1, 1, user_id, 1.0, timestamp)
            for user_id, count in enumerate(views)
            for _ in range(count)
        ],
    )
    segments = {
        (row.views, row.segment)
        for row in queries.customer_segments(spark, tables_dir).collect()
    }
    assert segments == {
        (count, segment) for segment, count in enumerate(sorted(set(views)))
    }


PURCHASE_DAYS_SQL = """WITH sold AS (
    SELECT category_id, event_time::DATE AS day, count(*) AS units, max(event_time::DATE) OVER () - 14 AS cutoff
    FROM stored_fact_price JOIN stored_dim_event USING (event_id)
    WHERE event_type = 'purchase' AND event_time IS NOT NULL AND category_id IS NOT NULL GROUP BY 1, 2
)"""


def test_forecast_covers_two_weeks_for_every_known_category(spark, data_dir):
    connection = run(spark, data_dir, queries.forecast_category_demand)
    assert_all_rows_satisfy(connection, "isfinite(forecast) AND forecast >= 0")
    assert_deterministic_columns_match(
        connection,
        f"""{PURCHASE_DAYS_SQL} SELECT category_id, day AS forecast_date, coalesce(units, 0) AS actual
        FROM (SELECT DISTINCT category_id, cutoff + unnest(range(1, 15))::INT AS day FROM sold WHERE sold.day <= cutoff)
        LEFT JOIN sold USING (category_id, day)""",
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    sql = f"""{PURCHASE_DAYS_SQL} SELECT sum((actual - forecast) ** 2) / sum((actual - coalesce(units, 0)) ** 2)
        FROM result r LEFT JOIN (FROM sold WHERE day BETWEEN cutoff - 6 AND cutoff) s
            ON s.category_id = r.category_id AND dayofweek(day) = dayofweek(forecast_date)"""
    assert value(run(spark, large_dir, queries.forecast_category_demand), sql) < 0.9


PRODUCTS_SQL = """WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id, brand) AS with_brand,
        count(*) OVER (PARTITION BY product_id, category_id) AS with_category
    FROM landed_events WHERE product_id IS NOT NULL
), products AS (
    SELECT product_id, first(brand ORDER BY with_brand DESC, brand) FILTER (brand NOT IN ('', 'other')) AS known_brand,
        first(category_id ORDER BY with_category DESC, category_id) FILTER (category_id IS NOT NULL) AS category
    FROM counted GROUP BY product_id
), training AS (FROM products WHERE known_brand IS NOT NULL AND product_id % 5 <> 0)"""


def test_imputed_brands_come_from_training_set(spark, data_dir):
    connection = run(spark, data_dir, queries.impute_missing_brand)
    prediction_set_sql = "SELECT product_id, known_brand FROM products ANTI JOIN training USING (product_id)"
    assert_deterministic_columns_match(
        connection, f"{PRODUCTS_SQL} {prediction_set_sql}"
    )
    assert_all_rows_satisfy(
        connection,
        f"predicted_brand IN ({PRODUCTS_SQL} SELECT known_brand FROM training)",
    )


def test_brand_imputation_beats_category_mode_baseline(spark, large_dir):
    sql = f"""{PRODUCTS_SQL} SELECT count_if(predicted_brand = r.known_brand) / count_if(commonest = r.known_brand)
        FROM result r JOIN products USING (product_id)
        LEFT JOIN (SELECT category, mode(known_brand) AS commonest FROM training GROUP BY 1) USING (category)"""
    assert value(run(spark, large_dir, queries.impute_missing_brand), sql) > 1


def test_brand_imputation_ignores_holdout_labels(spark):
    events_df = landed_events(spark, get_sample_dir("sf0.01"))
    relabelled_df = events_df.withColumn(
        "brand", expr("IF(product_id % 5 = 0, 'hidden', brand)")
    )
    assert_same_frames(
        *(
            brands.impute_brands(df).drop("known_brand")
            for df in (events_df, relabelled_df)
        )
    )


def test_every_product_gets_a_unit_vector(spark, data_dir):
    connection = run(spark, data_dir, queries.product_session_vectors)
    assert_all_rows_satisfy(
        connection,
        "len(vector) = 16 AND abs(list_dot_product(vector, vector) - 1) < 1e-5",
    )
    assert_deterministic_columns_match(
        connection,
        "SELECT product_id, count(*) AS events FROM landed_events WHERE product_id IS NOT NULL GROUP BY 1",
    )


TRANSITIONS_SQL = """WITH moves AS (
    SELECT drop_no, user_id, user_session, product_id, category_id,
        lead(product_id) OVER path AS next, lead(category_id) OVER path AS next_category
    FROM landed_events WINDOW path AS (PARTITION BY user_id, user_session ORDER BY event_time, product_id)
    QUALIFY next <> product_id
)"""


def test_nearest_neighbour_category_accuracy_beats_next_click_baseline(
    spark, large_dir
):
    connection = run(spark, large_dir, queries.product_session_vectors)
    sql = """SELECT vector, mode(category_id)::VARCHAR AS category
        FROM result JOIN landed_events USING (product_id) GROUP BY 1"""
    products_pdf = connection.execute(sql).df()
    embeddings = np.stack(products_pdf.vector)
    categories = products_pdf.category.to_numpy()
    nearest_indices = (
        embeddings @ embeddings.T - 2 * np.eye(len(products_pdf))
    ).argmax(axis=1)
    baseline_accuracy = value(
        connection,
        f"{TRANSITIONS_SQL} SELECT avg((category_id = next_category)::INT) FROM moves",
    )
    assert (categories[nearest_indices] == categories).mean() > 1.4 * baseline_accuracy


@pytest.fixture(scope="module")
def early_vectors(spark):
    """Return a DuckDB connection with product embeddings trained on all drops except the last."""
    sample_dir = get_sample_dir("sf0.1")
    return connect_duckdb(
        sample_dir,
        result=vectors.product_vectors(
            landed_events(spark, sample_dir).where("drop_no < 5")
        ).toArrow(),
    )


def compute_held_out_transition_auc(connection, condition="true") -> float:
    """Return the AUC of cosine similarity for transitions first seen in the last drop versus shuffled pairs."""
    sql = f"""{TRANSITIONS_SQL} SELECT a.vector AS here, b.vector AS there
        FROM (
            SELECT least(product_id, next) AS low, greatest(product_id, next) AS high FROM moves
            GROUP BY ALL HAVING min(drop_no) = 5 AND bool_or({condition})
        ) JOIN result a ON a.product_id = low JOIN result b ON b.product_id = high ORDER BY low, high"""
    transitions_pdf = connection.execute(sql).df()
    anchors = np.stack(transitions_pdf.here)
    positives = np.stack(transitions_pdf.there)
    negatives = np.random.default_rng(1).permutation(positives)
    similarities = np.concatenate(
        [(anchors * candidates).sum(axis=1) for candidates in (positives, negatives)]
    )
    return compute_auc(
        pd.Series(similarities),
        pd.Series(np.arange(len(similarities)) < len(transitions_pdf)),
    )


@pytest.mark.xfail(
    raises=AssertionError,
    strict=True,
    reason="Not met: about 0.65. A quarter of these moves join strangers' events in the guest session or in none.",
)
def test_embeddings_separate_holdout_transitions_from_random_pairs(early_vectors):
    assert compute_held_out_transition_auc(early_vectors) > 0.7


def test_embeddings_separate_single_user_holdout_transitions_from_random_pairs(
    early_vectors,
):
    single_user_filter = "user_session IS NOT NULL AND user_id <> (SELECT mode(user_id) FROM landed_events)"
    assert compute_held_out_transition_auc(early_vectors, single_user_filter) > 0.7


def test_every_session_gets_an_anomaly_score(spark, data_dir):
    connection = run(spark, data_dir, queries.session_anomaly_scores)
    assert_all_rows_satisfy(
        connection, "isfinite(score) AND score >= 0 AND strongest_signal IS NOT NULL"
    )
    assert_deterministic_columns_match(
        connection,
        """SELECT user_id, user_session, count(*) AS events, count(DISTINCT product_id) AS products FROM landed_events
        WHERE user_id IS NOT NULL AND user_session IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL""",
    )


def test_detects_injected_anomalous_sessions(spark):
    # Three synthetic sessions: a scraper, a card tester and a broken tracker.
    start_time = datetime(2024, 3, 1)
    anomaly_specs = (
        ("scraper", "view", 5.0, 900),
        ("tester", "purchase", 1.0, 60),
        ("broken", "?", 0.0, 40),
    )
    injected_events = [
        (
            start_time + timedelta(seconds=i),
            event_type,
            i,
            1,
            "acme",
            price,
            -1,
            session_id,
            1,
        )
        for session_id, event_type, price, num_events in anomaly_specs
        for i in range(num_events)
    ]
    events_df = landed_events(spark, get_sample_dir("sf0.01")).union(
        spark.createDataFrame(injected_events, LANDED_SCHEMA)
    )
    sessions_pdf = anomalies.score_anomalies(events_df).toPandas()
    injected_pdf = sessions_pdf[sessions_pdf.user_id == -1].set_index("user_session")
    assert injected_pdf.is_anomaly.all()
    assert injected_pdf.score.min() > sessions_pdf.score.quantile(0.995)
    assert injected_pdf.strongest_signal["broken"] == "faulty_events"
    assert sessions_pdf.is_anomaly.mean() < 0.05


def test_reviewer_labelled_anomalies_score_above_normal_sessions(spark, large_dir):
    audited_df = spark.read.parquet(table_path(large_dir, "audited_events"))
    sql = f"""SELECT score, arg_max(verdict, review_id) AS last_verdict
        FROM result JOIN '{table_path(large_dir, "session_reviews")}' USING (user_id, user_session)
        GROUP BY user_id, user_session, score"""
    sessions_pdf = (
        connect_duckdb(
            large_dir, result=anomalies.score_anomalies(audited_df).toArrow()
        )
        .execute(sql)
        .df()
    )
    auc_by_label = {}
    for label in ("scraping", "fraud", "tracking_fault"):
        eval_pdf = sessions_pdf[sessions_pdf.last_verdict.isin([label, "ordinary"])]
        auc_by_label[label] = compute_auc(
            eval_pdf.score, eval_pdf.last_verdict == label
        )
    assert min(auc_by_label.values()) > 0.9, auc_by_label


def test_communities_cover_graph_and_stay_within_connected_components(spark, data_dir):
    connection = run(spark, data_dir, product_communities)
    assert_deterministic_columns_match(
        connection,
        f"{CO_PURCHASES_SQL} SELECT product_id, count(*) AS strength FROM edges GROUP BY 1",
    )
    min_product_id_sql = "SELECT min(product_id) FROM result r WHERE r.community_id = result.community_id"
    assert_all_rows_satisfy(connection, f"community_id = ({min_product_id_sql})")
    unreachable_count_sql = f"""{CO_PURCHASES_SQL.replace("WITH", "WITH RECURSIVE")}, reach AS (
        SELECT community_id, community_id AS product_id FROM result
        UNION SELECT community_id, neighbour FROM reach JOIN edges USING (product_id)
    ) SELECT count(*) FROM result ANTI JOIN reach USING (community_id, product_id)"""
    assert value(connection, unreachable_count_sql) == 0


def compute_modularity(connection) -> float:
    return value(
        connection,
        f"""{CO_PURCHASES_SQL}, volumes AS (SELECT sum(strength) AS volume FROM result GROUP BY community_id)
        SELECT avg((a.community_id = b.community_id)::INT) - (SELECT sum(volume ** 2) / sum(volume) ** 2 FROM volumes)
        FROM edges JOIN result a USING (product_id) JOIN result b ON b.product_id = neighbour""",
    )


def test_communities_have_high_modularity(spark, large_dir):
    assert compute_modularity(run(spark, large_dir, product_communities)) >= 0.38


def test_communities_are_unchanged_by_lower_small_order_threshold(spark):
    sample_dir = get_sample_dir("sf0.01")
    communities_df = find_communities(
        order_lines(landed_events(spark, sample_dir)), small_order=2
    )
    assert (
        compute_modularity(connect_duckdb(sample_dir, result=communities_df.toArrow()))
        >= 0.38
    )
    assert_same_frames(communities_df, product_communities(spark, sample_dir))
