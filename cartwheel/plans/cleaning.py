"""Clean raw deliveries: cast the columns, drop the category code, fill missing brands and write cleaned CSV.

A run is written directly to its final folder, because object storage has no atomic folder rename. Two marker files next
to the folder track its progress: `<run>.started` is the manifest of its raw files until they are archived, and
`<run>.done` marks it as complete.
"""

from __future__ import annotations

import json
import logging
import posixpath
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from cartwheel.functions.csv_fields import field_position, parse_value, split_fields
from cartwheel.functions.events import brand_or_default
from cartwheel.functions.times import utc_now
from cartwheel.operators.skew import skew_join
from cartwheel.schemas import EVENT_COLUMNS, EVENT_FIELDS
from cartwheel.sources.csv_files import CsvFiles, data_lines, read_events, write_events
from cartwheel.sources.files import FileSystem, FileVersion, parallel_map

log = logging.getLogger(__name__)

RUN_NAME_FORMAT = "run_%Y-%m-%d_%H-%M-%S"
PREVIEW_ROWS = 10
STARTED, DONE = ".started", ".done"


class UploadChangedError(OSError):
    """A raw file was replaced while being read. Nothing was ingested; rerun the job."""


@dataclass(frozen=True)
class Folders:
    """Locations of incoming raw files, cleaned runs and archived raw files."""

    raw: str
    cleaned: str
    archive: str

    @classmethod
    def below(cls, root: str) -> Folders:
        """Return the default layout: raw_data, cleaned and archive under `root`."""
        return cls(f"{root}/raw_data", f"{root}/cleaned", f"{root}/archive")


def bind_by_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each data line's file_path and line_no, with every event column as a string.

    Columns are resolved by name from each file's own header. A column missing from the header or a short line is null.
    """
    positions = {f"{name}_at": field_position("header", name) for name in EVENT_COLUMNS}
    layouts = headers.select(
        "file_path", split_fields("line").alias("header")
    ).withColumns(positions)
    records = skew_join(
        data_lines(lines), layouts.drop("header"), ["file_path"], "left"
    )
    raw_columns = (
        get("fields", col(f"{name}_at")).alias(name) for name in EVENT_COLUMNS
    )
    return records.withColumn("fields", split_fields("line")).select(
        "file_path", "line_no", *raw_columns
    )


def clean_uploads(uploads: CsvFiles) -> DataFrame:
    """Parse raw files into typed events with their file_path, one per data line, in a single pass.

    Missing, empty or unparseable fields become null, and a null brand becomes 'other'. The category code and any
    unknown columns are dropped. No line is rejected at this stage.
    """
    typed_columns = (
        parse_value(col(name), data_type).alias(name)
        for name, data_type in EVENT_FIELDS.items()
    )
    raw_events = bind_by_header(uploads.lines(), uploads.headers())
    return raw_events.select("file_path", *typed_columns).withColumn(
        "brand", brand_or_default()
    )


def is_hidden(path: str) -> bool:
    """Return whether Spark treats the file as hidden because of its name."""
    return posixpath.basename(path).startswith(("_", "."))


def list_pending_uploads(spark: SparkSession, folders: Folders) -> CsvFiles:
    """Return all CSV files in the raw folder, first renaming hidden files with a prefix so that Spark reads them."""
    uploads = CsvFiles.below(spark, folders.raw)
    files = FileSystem(spark)
    while hidden_paths := list(filter(is_hidden, uploads.paths)):
        for folder, name in (
            posixpath.split(f"{folders.raw}/{path}") for path in hidden_paths
        ):
            files.move(f"{folder}/{name}", f"{folder}/{uuid4().hex[:8]}{name}")
        uploads = CsvFiles.below(spark, folders.raw)
    return uploads


def confirm_unchanged(uploads: CsvFiles) -> None:
    """Raise `UploadChangedError` if any file has changed since it was listed."""
    if changed := set(uploads.versions).difference(
        FileSystem(uploads.spark).find(uploads.root)
    ):
        raise UploadChangedError(f"{min(changed).path} changed while it was read")


def archive_uploads(
    files: FileSystem, folders: Folders, name: str, versions: Sequence[Sequence]
) -> None:
    """Move processed raw files to the archive folder `name`. A newer upload at the same path is left in place."""

    def archive_file(version: FileVersion) -> None:
        target = f"{folders.archive}/{name}/{version.path}"
        if not files.exists(target) and files.find(folders.raw, version.path) == [
            version
        ]:
            files.move(f"{folders.raw}/{version.path}", target)

    parallel_map(archive_file, [FileVersion(*version) for version in versions])


def list_completed_runs(files: FileSystem, cleaned_dir: str) -> list[str]:
    """Return the run folder names, oldest first, excluding runs that started but have not completed."""
    names = set(files.names(f"{cleaned_dir}/[!_.]*"))
    runs = (name for name in sorted(names) if not name.endswith((STARTED, DONE)))
    return [run for run in runs if run + DONE in names or run + STARTED not in names]


def next_available_run_time(
    files: FileSystem, cleaned_dir: str, used_names: Collection[str] = ()
) -> datetime:
    """Return the current time, advanced one second at a time until its run name is unused."""
    run_at = utc_now()
    while (run_name := run_at.strftime(RUN_NAME_FORMAT)) in used_names or files.exists(
        f"{cleaned_dir}/{run_name}"
    ):
        run_at += timedelta(seconds=1)
    return run_at


def write_run(
    uploads: CsvFiles, folders: Folders, run_at: datetime, by: Sequence[str] = ()
) -> str:
    """Clean raw files into the run folder for `run_at`, show a preview and return the run name.

    An existing run with the same name is archived and replaced. Set `by` to ["file_path"] to partition the output by
    raw file.
    """
    files = FileSystem(uploads.spark)
    run_name = run_at.strftime(RUN_NAME_FORMAT)
    run_dir = f"{folders.cleaned}/{run_name}"
    attempt_id = f"{run_name}-{uuid4().hex[:8]}"
    for suffix in (DONE, "", STARTED):
        if files.exists(run_dir + suffix):
            files.move(
                run_dir + suffix, f"{folders.archive}/replaced/{attempt_id}{suffix}"
            )

    files.publish_text(
        run_dir + STARTED,
        json.dumps({"attempt": attempt_id, "files": uploads.versions}),
    )
    write_events(clean_uploads(uploads), run_dir, by)
    cleaned_df = read_events(uploads.spark, run_dir, by)
    cleaned_df.printSchema()
    cleaned_df.show(PREVIEW_ROWS)
    confirm_unchanged(uploads)
    files.publish_text(run_dir + DONE, attempt_id)
    log.info("cleaned %d raw files into %s", len(uploads.paths), run_dir)
    return run_name


def archive_sources(files: FileSystem, folders: Folders) -> None:
    """Archive only the raw files that completed runs have processed. Idempotent."""
    for name in files.names(f"{folders.cleaned}/*{STARTED}"):
        manifest_path = f"{folders.cleaned}/{name}"
        if files.exists(manifest_path.removesuffix(STARTED) + DONE):
            manifest = json.loads(files.read_text(manifest_path))
            archive_uploads(files, folders, manifest["attempt"], manifest["files"])
            files.move(
                manifest_path, f"{folders.archive}/{manifest['attempt']}/_sources.json"
            )


def clean_delivery(spark: SparkSession, folders: Folders, run_at: datetime) -> str:
    """Clean and archive the pending raw CSV files, and return the run name.

    Files already cleaned by an interrupted run are archived first, so they are not processed twice.
    """
    files = FileSystem(spark)
    archive_sources(files, folders)
    run_name = write_run(list_pending_uploads(spark, folders), folders, run_at)
    archive_sources(files, folders)
    return run_name
