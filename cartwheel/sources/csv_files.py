"""CSV I/O: a line-numbering reader for unvalidated input, and a lossless writer and reader for internal files.

Incoming files are read as text, because each has its own header and every malformed line must be reported with its
location. Spark's CSV reader applies one column order to all files and silently skips whitespace-only lines.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from cartwheel.operators.combine import create_literal_df, create_empty_df
from cartwheel.operators.merge import PARTITION_ROW_MASK
from cartwheel.operators.skew import skew_join
from cartwheel.schemas import EVENT_COLUMNS, EVENT_FIELDS
from cartwheel.sources.files import FileSystem, FileVersion, parallel_map
from cartwheel.sources.scratch import materialize

# Line 1 is always treated as the header. Every later non-empty line is a data record.
IS_HEADER = "line_no = 1"
IS_DATA = "line_no > 1 AND line <> ''"

_SPLIT_KEY = ("file_path", "split_start")
_MIN_SPLIT_BYTES = 2 * 1024 * 1024
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")

# Embedded quotes are escaped by doubling; backslashes, NUL and leading or trailing whitespace are preserved.
_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_ROWS_PER_FILE = 1_000_000


class CsvFiles:
    """A fixed list of CSV files under a root directory. Files that arrive later are not included."""

    def __init__(
        self, spark: SparkSession, root: str, versions: Sequence[FileVersion]
    ) -> None:
        self.spark = spark
        self.root = root
        self.versions = versions
        self.paths = [version.path for version in versions]
        self._split_bytes = _split_bytes(
            spark, sum(version.size for version in versions)
        )

    @classmethod
    def below(
        cls, spark: SparkSession, root: str, folders: Sequence[str] = ("",)
    ) -> CsvFiles:
        """Recursively list the `.csv` files under `root`, optionally limited to the given subdirectories."""
        fs = FileSystem(spark)
        versions = (version for folder in folders for version in fs.find(root, folder))
        return cls(
            spark,
            root,
            [version for version in versions if version.path.endswith(".csv")],
        )

    def only(self, paths: set[str]) -> CsvFiles:
        """Return the subset of files whose path is in `paths`."""
        return CsvFiles(
            self.spark,
            self.root,
            [version for version in self.versions if version.path in paths],
        )

    def headers(self) -> DataFrame:
        """Return `file_path` and the header `line` of each file, without reading the rest of it."""
        lines = parallel_map(
            FileSystem(self.spark).first_line,
            [f"{self.root}/{path}" for path in self.paths],
        )
        rows = [
            {"file_path": path, "line": line}
            for path, line in zip(self.paths, lines, strict=True)
        ]
        return create_literal_df(self.spark, rows, "file_path string, line string")

    def lines(self) -> DataFrame:
        """Return file_path, split_start, line_no and line in a single pass, without shuffling or caching.

        Large files are split across tasks, and lines are numbered per split: from 1 in the first split and from 2 in
        the rest, so line 1 is always the header. Use `renumber` to convert these to absolute line numbers.
        """
        total_bytes = sum(version.size for version in self.versions)
        return self._scan(self.paths).coalesce(
            self.spark.sparkContext.defaultParallelism
            + total_bytes // self._split_bytes
        )

    def renumber(self, lines_df: DataFrame) -> DataFrame:
        """Convert split-relative line numbers to absolute ones, rescanning only the affected files."""
        paths = [
            row.file_path
            for row in lines_df.filter("split_start > 0")
            .select("file_path")
            .distinct()
            .collect()
        ]
        lines_before = F.sum("count").over(
            Window.partitionBy("file_path").orderBy("split_start")
        ) - col("count")
        offsets_df = (
            self._scan(paths)
            .groupBy(*_SPLIT_KEY)
            .count()
            .select(*_SPLIT_KEY, (lines_before - 1).alias("shift"))
        )
        joined_df = skew_join(
            lines_df,
            materialize(offsets_df.filter("split_start > 0")),
            _SPLIT_KEY,
            "left",
        )
        return joined_df.withColumn(
            "line_no", expr("line_no + coalesce(shift, 0)")
        ).drop("shift", "split_start")

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        empty_df = create_empty_df(
            self.spark,
            "file_path string, split_start bigint, line_no bigint, line string",
        )
        if not paths:
            return empty_df
        escaped_paths = [
            _GLOB_METACHARACTERS.sub(r"\\\g<0>", f"{self.root}/{path}")
            for path in paths
        ]
        row_index = monotonically_increasing_id().bitwiseAND(PARTITION_ROW_MASK)
        lines_df = (
            _one_split_per_task(self.spark, self._split_bytes)
            .read.text(escaped_paths)
            .select(
                self._path_below_root().alias("file_path"),
                col("_metadata.file_block_start").alias("split_start"),
                (row_index + expr("IF(_metadata.file_block_start = 0, 1, 2)")).alias(
                    "line_no"
                ),
                col("value").alias("line"),
            )
        )
        # The union binds the scan to the caller's session, whose config applies to everything downstream.
        return empty_df.union(lines_df)

    def _path_below_root(self) -> Column:
        depth = FileSystem(self.spark).absolute(self.root).rstrip("/").count("/")
        # Evaluated for every line, so avoid regular expressions and URL-decode only when needed.
        path = col("_metadata.file_path")
        has_host = substring_index(path, "/", 2).endswith("/")
        root = when(has_host, substring_index(path, "/", depth + 3))
        encoded = substr(
            path, length(root.otherwise(substring_index(path, "/", depth + 1))) + 2
        )
        return when(
            path.contains("%"), url_decode(replace(encoded, lit("+"), lit("%2B")))
        ).otherwise(encoded)


def _split_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Return a split size that spreads `total_bytes` across all cores, capped at Spark's `maxPartitionBytes`."""
    bytes_per_core = max(
        total_bytes // spark.sparkContext.defaultParallelism, _MIN_SPLIT_BYTES
    )
    # Each distinct split size needs its own session, so round down to a power of two.
    return min(
        2 ** (bytes_per_core.bit_length() - 1),
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
    )


@cache
def _one_split_per_task(spark: SparkSession, split_bytes: int) -> SparkSession:
    """Return a session with deterministic splits, one per task, so a row has the same index in its task and split."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def file_stream_options(bytes_per_batch: int | None) -> dict[str, str]:
    """Return options for a streaming file source that reads every file, regardless of modification time."""
    rate_limit = {"maxBytesPerTrigger": str(bytes_per_batch)} if bytes_per_batch else {}
    return {"maxFileAge": "36500d", **rate_limit}


def header_lines(lines_df: DataFrame) -> DataFrame:
    """Return the header line of each file."""
    return lines_df.filter(IS_HEADER)


def data_lines(lines_df: DataFrame) -> DataFrame:
    """Return the data lines, excluding headers and empty lines."""
    return lines_df.filter(IS_DATA)


def write_events(
    events: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write events to a new directory as CSV files with a header and the columns in landing schema order.

    `partition_by` lists additional string columns to partition the output by.
    """
    writer = events.select(*EVENT_COLUMNS, *partition_by).write.options(
        **_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.partitionBy(*partition_by).option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(folder)


def read_events(
    spark: SparkSession, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read the output of `write_events`. Empty strings become null; all other values round-trip unchanged."""
    string_schema = ", ".join(
        f"{name} string" for name in (*EVENT_COLUMNS, *partition_by)
    )
    raw_df = (
        spark.read.options(**_DIALECT, multiLine=True, mode="FAILFAST")
        .schema(string_schema)
        .csv(folder)
    )
    typed_cols = (
        nullif(name, lit("")).cast(dtype).alias(name)
        for name, dtype in EVENT_FIELDS.items()
    )
    return raw_df.select(*partition_by, *typed_cols)
