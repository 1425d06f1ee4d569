"""Named Parquet tables written in atomic batches and tracked by a commit log.

Each batch writes its data to new directories, then publishes one small commit record describing its changes. Readers
see only committed batches, so a job that fails before committing has no visible effect and is safe to retry. No
directory renames or locks are needed, so this also works on object storage.

Each table supports one writer at a time. Jobs that write to different tables may run concurrently.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from copy import deepcopy
from dataclasses import dataclass, field
from datetime import datetime
from threading import Lock
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from cartwheel.functions.events import all_not_null
from cartwheel.functions.times import EPOCH, MICROSECOND, utc_now
from cartwheel.operators.combine import create_empty_df
from cartwheel.sources.buckets import BucketSpec
from cartwheel.sources.files import FileSystem, OwnedFolder, parallel_map
from cartwheel.sources.scratch import scratch_folder

log = logging.getLogger(__name__)

# Partition label for directories whose rows were not split into logical partitions.
MIXED_PART = ""

# Destination for rows that belong to no table. They are readable until the transaction that wrote them ends.
STAGING = "staging"

# When present, this column subpartitions the output so that readers can prune directories.
SECTION = "section"

# Above this many directories, Spark lists files in a separate job.
_PARALLEL_LISTING_THRESHOLD = 32
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_listing_lock = Lock()


class NoSuchTable(LookupError):
    """Raised when a requested table does not exist in the warehouse."""


class Batch(NamedTuple):
    """A committed batch. Its rows are stamped with its start time, `loaded_at`, and visible from `committed_at`."""

    job: str
    loaded_at: datetime
    committed_at: datetime
    tables: frozenset[str]


@dataclass
class Snapshot:
    """The warehouse state produced by replaying the committed batches.

    `folders` maps each table to its directories and each directory to its partition label: the load that appended
    it, or a value such as a week. `notes` holds job metadata committed together with the data.
    """

    schemas: dict[str, str] = field(default_factory=dict)
    folders: dict[str, dict[str, str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    batches: dict[str, Batch] = field(default_factory=dict)

    @property
    def committed_at(self) -> datetime:
        """The commit timestamp of the latest batch."""
        return max(
            (batch.committed_at for batch in self.batches.values()), default=EPOCH
        )

    def folders_of(self, table: str, parts: Collection[str] | None = None) -> list[str]:
        """Return a table's directories, optionally limited to the given partitions."""
        return [
            folder
            for folder, part in self.folders.get(table, {}).items()
            if parts is None or part in parts
        ]

    def parts_of(self, table: str) -> list[str]:
        """Return a table's partition labels, oldest first. The list is empty for a new or truncated table."""
        return list(dict.fromkeys(self.folders.get(table, {}).values()))

    def loaded_through(self, tables: Collection[str], as_of: datetime) -> datetime:
        """Return the tables' `loaded_at` high-water mark at `as_of`, excluding batches not yet committed by then."""
        uncommitted_cutoffs = (
            batch.loaded_at - MICROSECOND
            for batch in self.batches.values()
            if as_of < batch.committed_at and not batch.tables.isdisjoint(tables)
        )
        return min([as_of, *uncommitted_cutoffs])

    def copy(self) -> Snapshot:
        """Return a copy of the snapshot that can be modified independently."""
        return Snapshot(
            dict(self.schemas),
            deepcopy(self.folders),
            dict(self.notes),
            dict(self.batches),
        )

    def apply(self, action: str, table: str, payload: Any) -> None:
        """Apply a single commit log action to the snapshot."""
        if action == "create":
            self.schemas.setdefault(table, payload)
            self.folders.setdefault(table, {})
        elif action == "add":
            self.folders[table].update(payload)
        elif action == "clear":
            for folder in self.folders_of(table, payload):
                del self.folders[table][folder]
        elif action == "copy":
            self.schemas[table], self.folders[table] = self.schemas[payload], dict(
                self.folders[payload]
            )
        else:
            del self.schemas[table], self.folders[table]


class Warehouse:
    """A collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.files = FileSystem(spark)
        self.root = (root if ":" in root else self.files.absolute(root)).rstrip("/")
        self._contents = Snapshot()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return an empty temporary warehouse in scratch storage."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot. Each commit record is read only once."""
        snapshot = self._contents
        if names := [
            name
            for name in self.files.names(f"{self.root}/batches/*.json")
            if name not in snapshot.batches
        ]:
            snapshot = snapshot.copy()
            raw_records = parallel_map(
                self.files.read_text, [f"{self.root}/batches/{name}" for name in names]
            )
            for name, record in zip(names, map(json.loads, raw_records), strict=True):
                for step in record["steps"]:
                    snapshot.apply(*step)
                snapshot.notes.update(record["notes"])
                timestamps = map(
                    datetime.fromisoformat,
                    (record["loaded_at"], record["committed_at"]),
                )
                snapshot.batches[name] = Batch(
                    record["job"],
                    *timestamps,
                    frozenset(step[1] for step in record["steps"]),
                )
            self._contents = snapshot
        return snapshot

    def table(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read a table, or the given partitions of it, from the latest snapshot."""
        return self.table_at(self.latest(), name, parts)

    def table_at(
        self, snapshot: Snapshot, name: str, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table from `snapshot`. Tables read from the same snapshot are mutually consistent."""
        if name not in snapshot.schemas:
            raise NoSuchTable(f"no table {name} in {self.root}")
        return read_folders(
            self.spark, snapshot.schemas[name], snapshot.folders_of(name, parts)
        )

    def create_views(self) -> None:
        """Register every table in the latest snapshot as a temporary view of the same name."""
        snapshot = self.latest()
        for name in snapshot.schemas:
            self.table_at(snapshot, name).createOrReplaceTempView(name)

    def history(self) -> DataFrame:
        """Return one row per committed batch, with its job, drop_no, loaded_at and committed_at."""
        self.files.make_folder(f"{self.root}/batches")
        reader = self.spark.read.schema(
            "job string, drop_no int, loaded_at string, committed_at string"
        )
        timestamp_cols = {
            name: col(name).cast("timestamp_ntz")
            for name in ("loaded_at", "committed_at")
        }
        return reader.json(f"{self.root}/batches").withColumns(timestamp_cols)

    @contextmanager
    def change(self, job: str, drop_no: int | None = None) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back on error. Empty transactions are not logged."""
        txn = Transaction(self, job, drop_no)
        try:
            yield txn
        except BaseException:
            txn.discard()
            raise
        txn.finish()


class Transaction:
    """An uncommitted batch of writes. Threads may share it as long as they work on disjoint tables."""

    def __init__(self, warehouse: Warehouse, job: str, drop_no: int | None) -> None:
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self.job, self.drop_no = job, drop_no
        self._before = warehouse.latest()
        self.contents = self._before.copy()
        self.notes = self.contents.notes
        self.loaded_at = max(utc_now(), self._before.committed_at + MICROSECOND)
        self._steps: list[tuple[str, str, Any]] = []
        self._written: list[OwnedFolder] = []
        self._staging: list[tuple[OwnedFolder, str]] = []

    def table(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read a table, or the given partitions of it, including this transaction's uncommitted writes."""
        return self._warehouse.table_at(self.contents, name, parts)

    def parts(self, name: str) -> list[str]:
        """Return a table's partition labels, including this transaction's uncommitted writes."""
        return self.contents.parts_of(name)

    def create(self, name: str, schema: str) -> None:
        """Create an empty table if it does not exist."""
        if name not in self.contents.schemas:
            self._do("create", name, schema)

    def attach(self, name: str, folder: str, schema: str) -> None:
        """Add existing Parquet data to a table in place. The files are never modified."""
        self.create(name, schema)
        self._do("add", name, {folder: MIXED_PART})

    def append(
        self,
        name: str,
        df: DataFrame,
        part: str | None = None,
        *,
        is_balanced: bool = False,
    ) -> DataFrame:
        """Append `df`, by default to this load's partition, and return the written rows.

        Set `is_balanced` to skip the rebalance shuffle when each section's rows already span only a few tasks.
        """
        self.create(name, _schema_ddl(df))
        folders = self._store(name, df, is_balanced=is_balanced)[MIXED_PART]
        self._do(
            "add",
            name,
            dict.fromkeys(
                folders, load_part_label(self.loaded_at) if part is None else part
            ),
        )
        return read_folders(self.spark, self.contents.schemas[name], folders)

    def route(
        self, df: DataFrame, routes: Mapping[str, Column], otherwise: str = STAGING
    ) -> dict[str, DataFrame]:
        """Evaluate `df` once and append each row to the first table in `routes` whose condition it matches.

        The tables must already exist. Returns the rows routed to each table and to `otherwise`, with all columns.
        """
        destination = coalesce(
            *(when(condition, table) for table, condition in routes.items()),
            lit(otherwise),
        )
        folder = self._write(
            next(iter(routes)), df.withColumn("part", destination), ["part"]
        )
        paths_by_table = dict.fromkeys((*routes, otherwise), ()) | self._parts_in(
            folder, df
        )
        for table, paths in paths_by_table.items():
            if table == STAGING:
                is_shared = any(
                    table_paths
                    for name, table_paths in paths_by_table.items()
                    if name != STAGING
                )
                self._staging.append((folder, f"part={STAGING}" if is_shared else ""))
            elif paths:
                self._do(
                    "add", table, dict.fromkeys(paths, load_part_label(self.loaded_at))
                )
        return {
            table: read_folders(self.spark, _schema_ddl(df), paths)
            for table, paths in paths_by_table.items()
        }

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as staging data, which is readable until the transaction ends."""
        folder = self._write(STAGING, df)
        self._staging.append((folder, ""))
        return read_folders(self.spark, _schema_ddl(df), [folder.path])

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table, creating it if needed, and return the written rows."""
        self.create(name, _schema_ddl(df))
        folders = (
            [self._write(name, df, partition_by).path]
            if partition_by
            else self._store(name, df)[MIXED_PART]
        )
        self.clear(name)
        self._do("add", name, dict.fromkeys(folders, MIXED_PART))
        return read_folders(self.spark, _schema_ddl(df), folders)

    def replace_parts(
        self, name: str, parts: Collection[str], df: DataFrame, by: Column
    ) -> None:
        """Overwrite only the given partitions with `df`, partitioned on `by`, which must be a non-null date or number.

        Rebalancing writes a small partition as one file and splits a large one across as many tasks as needed.
        """
        self.create(name, _schema_ddl(df))
        paths_by_part = self._store(
            name, df.withColumn("part", by).hint("rebalance", "part"), ["part"]
        )
        self.clear(name, parts)
        self._do(
            "add",
            name,
            {path: part for part, paths in paths_by_part.items() for path in paths},
        )

    def consume(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """Return and logically delete a table's rows, or the given partitions. Concurrent appends are preserved."""
        df = self.table(name, parts)
        self.clear(name, self.parts(name) if parts is None else parts)
        return df

    def clear(self, name: str, parts: Collection[str] | None = None) -> None:
        """Logically truncate a table, or the given partitions. Files are retained, so active readers are unaffected."""
        if self.contents.folders_of(name, parts):
            self._do("clear", name, None if parts is None else list(parts))

    def copy(self, source: str, name: str) -> None:
        """Shallow-clone the table `source` as `name`. Both tables share the same data files."""
        self._do("copy", name, source)

    def drop(self, name: str) -> None:
        """Drop a table if it exists."""
        if name in self.contents.schemas:
            self._do("drop", name)

    def bucketing(self, name: str) -> BucketSpec | None:
        """Return the bucket spec for new writes to a table, or None if it is not bucketed."""
        stored_spec = self.notes.get(f"buckets of {name}")
        return BucketSpec(*stored_spec) if stored_spec else None

    def bucket_from_now_on(self, name: str, bucket_spec: BucketSpec) -> None:
        """Enable bucketing for subsequent writes to a table, unless it already has a bucket spec."""
        self.notes.setdefault(f"buckets of {name}", bucket_spec)

    def finish(self) -> None:
        """Delete the staging data and commit. The commit record sorts after every record that the job has read."""
        for folder, subpath in self._staging:
            folder.remove(subpath)
        changed_notes = {
            key: value
            for key, value in self.notes.items()
            if value != self._before.notes.get(key)
        }
        if self._steps or changed_notes:
            committed_at = max(utc_now(), self.loaded_at)
            timestamps = {
                "loaded_at": self.loaded_at.isoformat(),
                "committed_at": committed_at.isoformat(),
            }
            record = {
                "job": self.job,
                "drop_no": self.drop_no,
                **timestamps,
                "steps": self._steps,
                "notes": changed_notes,
            }
            path = f"{self._warehouse.root}/batches/{committed_at:%Y%m%d-%H%M%S-%f}-{uuid4().hex[:8]}.json"
            self._warehouse.files.publish_text(path, json.dumps(record))
            log.info("%s: finished %s", self._warehouse.root, self.job)

    def discard(self) -> None:
        """Roll back the transaction by deleting everything it wrote."""
        for folder in self._written:
            folder.remove()

    def _do(self, action: str, table: str, payload: Any = None) -> None:
        self._steps.append((action, table, payload))
        self.contents.apply(action, table, payload)

    def _store(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        is_balanced: bool = False,
    ) -> dict[str, list[str]]:
        """Write `df` and return the new paths by partition. Keys containing nulls are not bucketed, to avoid skew."""
        if bucket_spec := self.bucketing(name):
            has_key = all_not_null(*bucket_spec.key)
            folders = [
                self._new_folder(bucket_spec.mark(name)),
                self._write(name, df.filter(~has_key), partition_by),
            ]
            bucket_spec.write(df.filter(has_key), folders[0].path, partition_by)
        else:
            folders = [self._write(name, df, partition_by, is_balanced)]
        paths_by_part = defaultdict(list)
        for folder in folders:
            parts = (
                self._parts_in(folder, df)
                if partition_by
                else {MIXED_PART: self._sections(folder.path, df)}
            )
            for part, paths in parts.items():
                paths_by_part[part] += paths
        return paths_by_part

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        is_balanced: bool = False,
    ) -> OwnedFolder:
        folder = self._new_folder(name)
        if SECTION in df.columns:
            partition_by = [*partition_by, SECTION]
            df = df if is_balanced else df.hint("rebalance", *partition_by)
        df.write.partitionBy(*partition_by).parquet(folder.path)
        return folder

    def _new_folder(self, name: str) -> OwnedFolder:
        folder = OwnedFolder(
            self._warehouse.files, f"{self._warehouse.root}/data", name
        )
        self._written.append(folder)
        return folder

    def _parts_in(self, folder: OwnedFolder, df: DataFrame) -> dict[str, list[str]]:
        subdirs = self._warehouse.files.names(f"{folder.path}/part=*")
        return {
            subdir.removeprefix("part="): self._sections(f"{folder.path}/{subdir}", df)
            for subdir in subdirs
        }

    def _sections(self, path: str, df: DataFrame) -> list[str]:
        if SECTION not in df.columns:
            return [path]
        return [
            f"{path}/{subdir}"
            for subdir in self._warehouse.files.names(f"{path}/{SECTION}=*")
        ]


def load_part_label(loaded_at: datetime) -> str:
    """Return a load's partition label: its timestamp in microseconds since the epoch."""
    return str((loaded_at - EPOCH) // MICROSECOND)


def load_parts_as_of(parts: Collection[str], as_of: datetime) -> list[str]:
    """Return the single-load partitions of a star schema table that were loaded at or before `as_of`."""
    return [
        part
        for part in parts
        if part != MIXED_PART and int(part) <= int(load_part_label(as_of))
    ]


def section_of(folder: str) -> str | None:
    """Return the `SECTION` partition value in a directory's name, or None if it has none."""
    name = folder.rpartition("/")[2]
    return name.removeprefix(f"{SECTION}=") if name.startswith(f"{SECTION}=") else None


def read_folders(spark: SparkSession, schema: str, folders: Sequence[str]) -> DataFrame:
    """Read the given Parquet directories into a single DataFrame."""
    if not folders:
        return create_empty_df(spark, schema)
    with (
        _one_listing_task_per_core(spark)
        if len(folders) > _PARALLEL_LISTING_THRESHOLD
        else nullcontext()
    ):
        return spark.read.schema(schema).parquet(*folders)


@contextmanager
def _one_listing_task_per_core(spark: SparkSession) -> Iterator[None]:
    """Cap listing parallelism if unset. Spark's default of one task per directory costs far more than the listing."""
    with _listing_lock, ExitStack() as stack:
        if spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None:
            spark.conf.set(
                _LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism
            )
            stack.callback(spark.conf.unset, _LISTING_PARALLELISM_SETTING)
        yield


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(
        f"`{name}` {dtype}" for name, dtype in df.dtypes if name != SECTION
    )
