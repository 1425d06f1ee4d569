"""Tests that default settings apply only to unset Spark config keys."""

from cartwheel.session import DEFAULT_SETTINGS, build_session
from tests.support.fixtures import settings


def test_defaults_do_not_override_existing_config(spark):
    configured_key = "spark.sql.maxConcurrentOutputFileWriters"
    unset_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with settings(spark, {configured_key: "9", unset_key: None}):
        session = build_session()
        assert (session.conf.get(configured_key), session.conf.get(unset_key)) == (
            "9",
            DEFAULT_SETTINGS[unset_key],
        )
