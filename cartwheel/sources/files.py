"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar
from uuid import uuid4

from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_PARALLEL_CALLS = 16
_CALLS_PER_THREAD = 8


def parallel_map(
    operation: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply a file operation to each item, using threads for larger inputs because remote calls are I/O-bound."""
    if len(items) <= _CALLS_PER_THREAD:
        return list(map(operation, items))
    with ThreadPoolExecutor(
        min(_PARALLEL_CALLS, 1 + len(items) // _CALLS_PER_THREAD)
    ) as pool:
        return list(pool.map(operation, items))


class FileVersion(NamedTuple):
    """File metadata at listing time. Size and modification time distinguish re-uploads to the same path."""

    path: str
    size: int
    modified: int


class FileSystem:
    """A wrapper around the Hadoop file systems available to a session. Paths are plain strings, not URL-encoded."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the files and directories that match a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        matches = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.globStatus(hadoop_path)
        )
        # Join the paths in the JVM to fetch them all in a single Py4J call.
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(matches).mkString("\0")
            if matches
            else ""
        )
        return [posixpath.basename(path) for path in joined_paths.split("\0") if path]

    def find(self, root: str, subpath: str = "") -> list[FileVersion]:
        """Recursively list the files at `root/subpath` (a file or directory), with paths relative to `root`."""
        fs, hadoop_path = self._locate(posixpath.join(root, subpath))
        prefix_len = len(self.absolute(root).rstrip("/")) + 1
        versions = []
        stack = list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []
        while stack:
            status = stack.pop()
            if status.isDirectory():
                stack += fs.listStatus(status.getPath())
            else:
                path = status.getPath().toUri().getPath()[prefix_len:]
                versions.append(
                    FileVersion(path, status.getLen(), status.getModificationTime())
                )
        return sorted(versions)

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().getPath()

    def uri(self, path: str) -> str:
        """Return the fully qualified, URL-encoded URI, which resolves the same way on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory within its file system. An existing target is never overwritten."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        """Return the content of a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, path: str) -> str:
        """Read only the first line of a text file, stripping any byte order mark as Spark does."""
        fs, hadoop_path = self._locate(path)
        stream = getattr(self._jvm, "java.io.InputStreamReader")(
            fs.open(hadoop_path), "UTF-8"
        )
        try:
            return (
                getattr(self._jvm, "java.io.BufferedReader")(stream).readLine() or ""
            ).removeprefix("\ufeff")
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a UTF-8 text file. See `publish`."""
        self.publish(path, text.encode())

    def publish(self, path: str, content: bytes) -> None:
        """Atomically create a file by renaming a temporary one. Raises FileExistsError if `path` already exists."""
        temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid4().hex}")
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)


class OwnedFolder:
    """A uniquely named directory created by this process. The library never deletes any other kind of path."""

    def __init__(self, files: FileSystem, parent: str, prefix: str) -> None:
        self._files = files
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"

    def remove(self, subpath: str = "") -> None:
        """Recursively delete the directory, or only `subpath` within it."""
        fs, hadoop_path = self._files._locate(f"{self.path}/{subpath}")
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        fs, hadoop_path = self._files._locate(self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
