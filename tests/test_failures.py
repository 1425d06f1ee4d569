"""Loads give the same result when tasks fail, the cluster is resized, or the whole application is killed."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from cartwheel.plans import queries, star_load
from cartwheel.plans.load_report import inserted_facts
from cartwheel.schemas import EVENT_COLUMNS, GENERATED_DIMENSIONS
from cartwheel.sources.csv_files import CsvFiles
from cartwheel.sources.scratch import materialize
from cartwheel.sources.tables import landed_events, create_working_copy
from cartwheel.sources.warehouse import Transaction
from cartwheel.statements import statement
from tests.support.comparing import (
    assert_matches_statement,
    assert_same_rows,
    connect_duckdb,
)
from tests.support.files import put
from tests.support.fixtures import collect_multiset, settings


def test_refresh_recovers_when_every_event_scan_task_fails_once(
    spark, odd_dir, tmp_path
):
    failure_marker_dir = tmp_path / "failures"
    failure_marker_dir.mkdir()

    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            Path(failure_marker_dir, str(task_context.taskAttemptId())).touch()
            raise OSError("made-up loss of an executor")

    landed_df = landed_events(spark, odd_dir)
    warehouse = create_working_copy(spark, odd_dir)
    with warehouse.change("refresh") as txn:
        star_load.refresh(
            txn, landed_df.mapInArrow(fail_first_attempt, landed_df.schema)
        )

    assert any(failure_marker_dir.iterdir())
    expected = (
        connect_duckdb(odd_dir)
        .sql(statement(queries.refresh_star))
        .to_arrow_table()
        .select(EVENT_COLUMNS)
    )
    assert_same_rows(
        inserted_facts(warehouse).select(*EVENT_COLUMNS).toArrow().to_pylist(),
        expected.to_pylist(),
    )
    for dimension in GENERATED_DIMENSIONS:
        assert set(
            collect_multiset(
                warehouse.table(dimension.table).select(dimension.id_column)
            ).values()
        ) == {1}


def test_line_numbers_are_stable_across_split_sizes_without_caching(spark, tmp_path):
    put(str(tmp_path), "a.csv", *map(str, range(1, 2001)))
    cached_rdd_count = spark.sparkContext._jsc.getPersistentRDDs().size()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        files = CsvFiles.below(spark, str(tmp_path))
        lines_df = files.renumber(files.lines())
        # Simulate a cluster scale-down, which would change the input splits.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1300")
        assert collect_multiset(
            lines_df.select(col("line").cast("bigint") == col("line_no"))
        ) == {(True,): 2000}
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached_rdd_count


def test_restart_ignores_uncommitted_files_from_killed_job(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(Transaction, "discard", lambda txn: None)
    assert_matches_statement(spark, odd_dir, queries.refresh_restart_after_stop)


@pytest.fixture
def changeable_checkpoint_dir(spark):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        yield


def test_materialize_writes_to_configured_checkpoint_dir(
    spark, changeable_checkpoint_dir, tmp_path
):
    with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
        written_files = materialize(spark.range(3)).inputFiles()
    assert written_files
    assert all(str(tmp_path) in uri for uri in written_files)


def test_materialize_requires_checkpoint_dir_on_cluster(
    spark, changeable_checkpoint_dir, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with settings(spark, {"spark.checkpoint.dir": None}), pytest.raises(
        RuntimeError, match="spark.checkpoint.dir"
    ):
        materialize(spark.range(3))
