"""Read and write binary files on shared storage directly from Spark tasks.

Each task attempt writes to unique file names and returns them as rows. Spark commits the rows of one attempt per task
to a manifest table, and readers open only the files listed there. Orphaned files from failed or speculative attempts
are therefore never read, and no rename is needed.
"""

from __future__ import annotations

import posixpath
import re
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame


def new_file_name(suffix: str) -> str:
    """Return a file name that is unique across task attempts. Names sort by partition id."""
    return f"part-{TaskContext.get().partitionId():06d}-{uuid4().hex}{suffix}"


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing, creating parent directories as needed."""
    fs, path = _locate(uri)
    fs.create_dir(posixpath.dirname(path))
    return fs.open_output_stream(path, compression=None)


def open_seekable(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _locate(uri)
    return fs.open_input_file(path)


def repartition_by_file(files_df: DataFrame) -> DataFrame:
    """Use as many partitions as there are files. Spark would otherwise size tasks by the listing, not the file data."""
    return files_df.repartition(max(1, files_df.count()))


def _locate(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
