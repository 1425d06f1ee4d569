"""Compare a query's result with its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import math
from collections.abc import Callable

import duckdb
import pyarrow as pa
from pyspark.sql import SparkSession

from cartwheel.schemas import FACT_TABLE, GENERATED_DIMENSIONS, Dimension
from cartwheel.sources.tables import INPUT_SCHEMAS, input_table_name, table_path
from cartwheel.statements import statement


def connect_duckdb(data_dir: str, **results: pa.Table) -> duckdb.DuckDBPyConnection:
    """Return a connection with a view for each input table and each given result."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
        )
    for name, table in results.items():
        connection.register(name, table)
    return connection


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that two multisets of rows are equal, allowing for floating-point error from summation order."""

    def sort_key(row: dict) -> tuple:
        fields = sorted(row.items())
        non_float_values = [
            repr(value) for _, value in fields if not isinstance(value, float)
        ]
        return non_float_values, [
            (name, value) for name, value in fields if isinstance(value, float)
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"got {actual_row}, wanted {expected_row}"


def assert_matches_statement(
    spark: SparkSession, data_dir: str, query: Callable
) -> None:
    actual = query(spark, data_dir).toArrow()
    expected = connect_duckdb(data_dir).sql(statement(query)).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_matches_but_for_new_ids(
    spark: SparkSession, data_dir: str, query: Callable
) -> None:
    """Assert that a query matches its reference SQL, validating generated surrogate keys separately.

    The SQL cannot reproduce these keys, so it omits their columns for a new star schema and returns them as null
    for an existing one.
    """
    actual = query(spark, data_dir).toArrow()
    connection = connect_duckdb(data_dir)
    expected = connection.sql(statement(query)).to_arrow_table()
    rows = actual.to_pylist()
    for dimension in GENERATED_DIMENSIONS:
        id_column = dimension.id_column
        if id_column not in actual.column_names:
            continue
        assert actual[id_column].null_count == 0
        if id_column in expected.column_names:
            existing_ids_sql = " UNION ".join(
                f"SELECT {id_column} FROM {input_table_name(t)}"
                for t in (dimension.table, FACT_TABLE)
            )
            [(max_existing_id,)] = connection.execute(
                f"SELECT coalesce(max({id_column}), 0) FROM ({existing_ids_sql})"
            ).fetchall()
            rows_with_new_ids = [
                row for row in rows if row[id_column] > max_existing_id
            ]
            _assert_valid_surrogate_keys(rows_with_new_ids, dimension)
            for row in rows_with_new_ids:
                row[id_column] = None
        else:
            _assert_valid_surrogate_keys(rows, dimension)
            for row in rows:
                del row[id_column]
    assert_same_rows(rows, expected.to_pylist())


def _assert_valid_surrogate_keys(rows: list[dict], dimension: Dimension) -> None:
    """Assert that surrogate keys map one-to-one to dimension members and increase with each data drop."""
    members = {
        (
            row[dimension.id_column],
            row.get("added_in_drop", 0),
            *map(row.get, dimension.key),
        )
        for row in rows
    }
    assert (
        len(members)
        == len({member[0] for member in members})
        == len({member[1:] for member in members})
    )
    drop_numbers = [drop_no for _, drop_no in sorted(member[:2] for member in members)]
    assert drop_numbers == sorted(drop_numbers)
