"""Shared fixtures for the Spark session and input table directories."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators.sizing import SMALL_INPUT_SETTING
from cartwheel.plans.cleaning import Folders
from cartwheel.session import local_session
from cartwheel.sources.warehouse import Warehouse
from tests.support.odd_tables import generate_edge_case_tables, write_tables

# Force the large-input code paths on small tables: disable broadcasts, salt hot keys and prune merge targets.
LARGE_INPUT_CONF = {
    SMALL_INPUT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_sample_dir(scale_factor: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def ids(df: DataFrame, column: str = "id") -> list:
    return sorted(row[0] for row in df.select(column).collect())


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def remove_last_checkpoint_commit(warehouse: Warehouse, job_name: str) -> None:
    """Simulate a stream stopping after it writes its last batch but before Spark commits it to the checkpoint."""
    commits_dir = Path(
        warehouse.files.absolute(warehouse.root), "streams", job_name, "commits"
    )
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str | None]) -> Iterator[None]:
    """Temporarily override the Spark configuration. A value of None unsets the key."""

    def apply_conf(conf: Mapping[str, str | None]) -> None:
        for key, value in conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    original_conf = {key: spark.conf.get(key, None) for key in values}
    apply_conf(values)
    try:
        yield
    finally:
        apply_conf(original_conf)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Return a session that retries failed tasks once and uses a DST time zone, which must not affect results."""
    session = local_session(
        settings={
            "spark.master": "local[*,2]",
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def folders(tmp_path) -> Folders:
    return Folders.below(str(tmp_path))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over sample tables, edge-case tables (using large-input code paths) and empty tables."""
    if request.param == "sample":
        return get_sample_dir("sf0.01")
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
