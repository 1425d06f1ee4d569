"""Read and write bucketed Parquet directories, which need no shuffle when joined on the bucket key.

Spark supports bucketing only through its catalog, so each read or write registers a temporary external table.
Dropping that table does not delete its files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cartwheel.sources.scratch import scratch_folder


class BucketSpec(NamedTuple):
    """The bucket count and the columns hashed to assign rows to buckets."""

    buckets: int
    key: Sequence[str]

    def mark(self, table_name: str) -> str:
        """Return the name prefix of a table's directories written with this bucket spec."""
        return f"{table_name}-in-{self.buckets}-buckets"

    def write(
        self, df: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Write `df` to a new directory, one file per bucket."""
        writer = df.repartition(self.buckets, *self.key).write.bucketBy(
            self.buckets, *self.key
        )
        with _temp_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, "parquet", partitionBy=list(partition_by), path=folder
            )

    @contextmanager
    def read(
        self, spark: SparkSession, schema: str, folders: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield one or more bucketed directories as a single bucketed table, valid until the context exits."""
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}, folder int) USING parquet PARTITIONED BY (folder) "
                f"CLUSTERED BY ({', '.join(self.key)}) INTO {self.buckets} BUCKETS "
                f"LOCATION {_quote_sql_string(scratch_folder(spark, 'buckets'))}"
            )
            partition_specs = (
                f"PARTITION (folder = {i}) LOCATION {_quote_sql_string(path)}"
                for i, path in enumerate(folders)
            )
            spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
            yield spark.table(table_name).drop("folder")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"cartwheel_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
