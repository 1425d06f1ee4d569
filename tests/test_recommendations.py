"""Recommendations stay exact while limiting shuffle and write volume. All test events are synthetic."""

import pytest

from cartwheel.models import recommendations
from cartwheel.sources.scratch import materialize
from tests.support.fixtures import collect_multiset
from tests.support.work import measured


@pytest.fixture(scope="module")
def views(spark):
    """Generate 40 events each for 300 users and 3,000 for one heavy user, over 400 products with skewed popularity."""
    return materialize(
        spark.range(15_000).selectExpr(
            "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id) AS event_time",
            "IF(id % 7 = 0, 'cart', 'view') AS event_type",
            "bigint(400 * pow(pmod(hash(id), 10000) / 10000, 3)) AS product_id",
            "least(id div 40, 300) AS user_id",
            "'s' AS user_session",
        )
    )


def test_unaggregated_votes_are_not_shuffled_or_written(spark, views):
    with measured(spark) as metrics:
        assert len(recommendations.recommend(views, held_out_days=0).collect()) > 3000
    assert 0 < metrics["shuffled_rows"] + metrics["written_rows"] < 20 * views.count()


def test_user_block_scoring_matches_full_vote_aggregation(views, monkeypatch):
    def collect_recommendations(votes_per_user):
        monkeypatch.setattr(recommendations, "_VOTES_PER_USER", votes_per_user)
        return collect_multiset(
            recommendations.recommend(views, held_out_days=0, first_depth=24)
        )

    assert collect_recommendations(24_000) == collect_recommendations(0)
