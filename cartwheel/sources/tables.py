"""Read input tables, stored as `<name>.parquet` in a data directory, with explicit schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cartwheel.schemas import LANDED_SCHEMA, STAR_SCHEMAS, STAR_TABLES
from cartwheel.sources.files import FileSystem
from cartwheel.sources.warehouse import Warehouse
from cartwheel.star import Star

LANDED_EVENTS = "landed_events"

_LINE_SCHEMA = "file_path string, line_no bigint, line string"


def input_table_name(table: str) -> str:
    """Return the input table name for a star schema table."""
    return f"stored_{table}"


INPUT_SCHEMAS = {
    "raw_lines": f"{_LINE_SCHEMA}, drop_no int",
    "staged_lines": _LINE_SCHEMA,
    LANDED_EVENTS: LANDED_SCHEMA,
    **{input_table_name(table): schema for table, schema in STAR_SCHEMAS.items()},
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists in `data_dir`."""
    return FileSystem(spark).exists(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed events waiting to be loaded, each with its drop number."""
    return read_table(spark, data_dir, LANDED_EVENTS)


def read_stored_star(spark: SparkSession, data_dir: str) -> Star:
    """Return a read-only view of the star schema written by previous loads."""
    return Star(lambda table: read_table(spark, data_dir, input_table_name(table)))


def create_working_copy(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = STAR_TABLES
) -> Warehouse:
    """Return a scratch warehouse with a zero-copy clone of the stored star schema. The input is never modified."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.change("attach") as txn:
        for table in tables:
            txn.attach(
                table,
                table_path(data_dir, input_table_name(table)),
                STAR_SCHEMAS[table],
            )
    return warehouse
