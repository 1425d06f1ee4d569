"""Scratch storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cartwheel.sources.files import FileSystem, OwnedFolder

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by `spark.checkpoint.dir`.

    Only a local session may leave it unset. It then gets a temporary folder, which all its tasks can see.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartwheel-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the enclosing `scratch_scope` exits, or else on application exit."""
    return _new_folder(spark, prefix).path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a scratch Parquet table and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table has size statistics, so Spark
    broadcasts it only if it is small, and downstream reads benefit from column pruning.
    """
    folder = scratch_folder(rows.sparkSession, "table")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so it does not accumulate in long-running applications.

    Results may depend on scratch tables, so write or collect them inside the block.
    """
    folder = _new_folder(spark, "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def _new_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    return OwnedFolder(
        FileSystem(spark), _scope_folder.get() or application_folder(spark), prefix
    )


def application_folder(spark: SparkSession) -> str:
    """Return the application-scoped scratch directory, which is deleted on exit."""
    root = checkpoint_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        folder = OwnedFolder(FileSystem(spark), root, "cartwheel")
        folder.remove_at_exit()
        _application_folders[cache_key] = folder.path
    return _application_folders[cache_key]
