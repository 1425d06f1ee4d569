"""Load cleaned CSV files into the typed landing table and quarantine lines that fail schema validation.

Every loaded file is recorded, so bulk loads and the ingest stream can share a folder without loading a file twice.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    row_number,
    size,
    struct,
    when,
)

from cartwheel.functions.csv_fields import (
    field_position,
    parse_value,
    split_fields,
    normalize_nulls,
)
from cartwheel.functions.events import brand_or_default
from cartwheel.functions.times import timestamp_literal
from cartwheel.operators.combine import create_literal_df, union_all
from cartwheel.operators.skew import skew_join
from cartwheel.plans.cleaning import PREVIEW_ROWS, list_completed_runs
from cartwheel.schemas import EVENT_COLUMNS, EVENT_FIELDS, EVENT_SCHEMA, TEXT_WIDTHS
from cartwheel.sources.csv_files import IS_DATA, IS_HEADER, CsvFiles, data_lines
from cartwheel.sources.scratch import scratch_scope
from cartwheel.sources.warehouse import STAGING, Transaction, Warehouse, load_part_label

LANDING = "landing"
LANDING_SCHEMA = f"file_path string, {EVENT_SCHEMA}"

REJECTED_LINES = "rejected_lines"
_REJECTED_SCHEMA = (
    "file_path string, line_no bigint, reason string, bad_column string, line string"
)
REJECTED_EVENTS = "rejected_events"

LOADED_FILES = "loaded_files"
_LOADED_SCHEMA = "file_path string, header string, loaded_at timestamp_ntz"

# The metadata key formed from this prefix and a run name maps to the landing table part that the run was loaded into.
_LOADED_RUN_PREFIX = "loaded run "
_LANDING_POSITIONS = range(len(EVENT_COLUMNS))


def validate_lines(
    lines: DataFrame, positions: Sequence[Column | int] = _LANDING_POSITIONS
) -> DataFrame:
    """Parse numbered lines from cleaned files and validate them against the landing schema.

    `positions` gives the zero-based field index of each event column. Adds the typed event columns, `reason`
    (field_count, unreadable, too_long, or null for a valid line) and `bad_column`, the first invalid column.
    """
    fields_df = lines.withColumn("fields", split_fields("line"))
    column_positions = zip(EVENT_COLUMNS, positions, strict=True)
    text_columns = {
        f"{name}_text": normalize_nulls(get("fields", position))
        for name, position in column_positions
    }
    typed_columns = {
        name: parse_value(col(f"{name}_text"), dtype)
        for name, dtype in EVENT_FIELDS.items()
    }

    field_count_matches = size("fields") == len(EVENT_COLUMNS)
    bad_column = when(
        field_count_matches,
        coalesce(*(when(_cast_failed(name), name) for name in EVENT_COLUMNS)),
    )
    reason = (
        when(~field_count_matches, "field_count")
        .when(col("bad_column").isin(*TEXT_WIDTHS), "too_long")
        .when(isnotnull("bad_column"), "unreadable")
    )
    validated_df = (
        fields_df.withColumns(text_columns)
        .withColumns(typed_columns)
        .withColumn("bad_column", bad_column)
    )
    lineage_columns = [
        name
        for name in ("file_path", "split_start", "line_no")
        if name in lines.columns
    ]
    return validated_df.select(
        *lineage_columns, reason.alias("reason"), "bad_column", "line", *EVENT_COLUMNS
    )


def _cast_failed(name: str) -> Column:
    if name in TEXT_WIDTHS:
        return length(name) > TEXT_WIDTHS[name]
    return isnull(name) & isnotnull(f"{name}_text")


def normalise_nulls(events: DataFrame) -> DataFrame:
    """Replace empty strings and null markers with null in every string column, as the landing load does."""
    string_columns = [name for name, dtype in EVENT_FIELDS.items() if dtype == "string"]
    return events.withColumns(
        {name: normalize_nulls(col(name)) for name in string_columns}
    )


def create_landing(change: Transaction) -> None:
    """Create the landing, quarantine and loaded-files tables if they do not exist."""
    change.create(LANDING, LANDING_SCHEMA)
    change.create(REJECTED_LINES, _REJECTED_SCHEMA)
    change.create(LOADED_FILES, _LOADED_SCHEMA)


def land_files(change: Transaction, files: CsvFiles) -> None:
    """Load cleaned files into the landing table in a single pass, skipping those already loaded.

    A file is reread only if it has an invalid line beyond its first split, to compute that line's number.
    """
    create_landing(change)
    if files.paths and change.parts(LOADED_FILES):
        paths_df = create_literal_df(
            change.spark,
            [{"file_path": path} for path in files.paths],
            "file_path string",
        )
        loaded_df = change.table(LOADED_FILES).filter(
            col("file_path").between(min(files.paths), max(files.paths))
        )
        files = files.only(
            {
                row.file_path
                for row in paths_df.join(loaded_df, "file_path", "left_anti").collect()
            }
        )
    if files.paths:
        unnumbered_rejects = land_lines(
            change, files.lines(), is_numbered=col("split_start") == 0
        )
        if unnumbered_rejects.inputFiles():
            with scratch_scope(change.spark):
                change.append(REJECTED_LINES, files.renumber(unnumbered_rejects))


def land_lines(
    change: Transaction, lines: DataFrame, is_numbered: Column | bool = True
) -> DataFrame:
    """Load lines from cleaned files and return, as staging data, the rejected lines that still need line numbers.

    Each line is parsed once. A single write routes valid lines to the landing table, invalid lines to quarantine, and
    each file's header to the loaded-files table.
    """
    create_landing(change)
    is_header = expr(IS_HEADER)
    is_rejected = isnotnull("reason")
    audit_columns = {
        "header": when(is_header, col("line")),
        "line": when(is_rejected, col("line")),
        "loaded_at": timestamp_literal(change.loaded_at),
    }
    validated_df = validate_lines(lines.filter(is_header | expr(IS_DATA))).withColumns(
        audit_columns
    )
    routes = {
        LANDING: ~is_header & ~is_rejected,
        LOADED_FILES: is_header,
        REJECTED_LINES: lit(is_numbered),
    }
    return change.route(validated_df, routes)[STAGING]


def validate_and_stage_events(change: Transaction, events: DataFrame) -> DataFrame:
    """Apply the landing rules to already typed events and return the valid ones as staging data.

    Events with a string that exceeds its maximum length go to a separate quarantine table.
    """
    change.create(REJECTED_EVENTS, EVENT_SCHEMA)
    is_too_long = reduce(operator.or_, map(_cast_failed, TEXT_WIDTHS))
    return change.route(normalise_nulls(events), {REJECTED_EVENTS: is_too_long})[
        STAGING
    ]


def recover_quarantined_lines(warehouse: Warehouse) -> DataFrame:
    """Reparse quarantined lines using their file header's column order, then load and return those that are now valid.

    Loads map columns by position, so a file with two swapped columns is almost entirely quarantined. A header is used
    only if it lists exactly the event columns, in any order and case. Lines that still fail remain in quarantine with
    an updated reason.
    """
    with warehouse.change("recover lines") as change:
        create_landing(change)
        valid_headers = (
            change.table(LOADED_FILES)
            .withColumn("header", lower("header"))
            .select("file_path", split_fields("header").alias("names"))
            .filter(array_sort("names") == lit(sorted(EVENT_COLUMNS)))
        )
        lines = skew_join(
            change.consume(REJECTED_LINES), valid_headers, ["file_path"], "left"
        )
        positions = [
            coalesce(field_position("names", name), lit(i))
            for i, name in enumerate(EVENT_COLUMNS)
        ]
        outputs = change.route(
            validate_lines(lines, positions),
            {LANDING: isnull("reason")},
            otherwise=REJECTED_LINES,
        )
    return outputs[LANDING].select("file_path", "line_no", *EVENT_COLUMNS)


def get_loaded_runs(warehouse: Warehouse) -> dict[str, str]:
    """Map the name of each bulk-loaded run folder to its part of the landing table."""
    notes = warehouse.latest().notes.items()
    return {
        key.removeprefix(_LOADED_RUN_PREFIX): part
        for key, part in notes
        if key.startswith(_LOADED_RUN_PREFIX)
    }


def list_unloaded_runs(warehouse: Warehouse, cleaned: str) -> list[str]:
    """Return the names of the completed run folders under `cleaned` that are not loaded yet, oldest first."""
    loaded_runs = get_loaded_runs(warehouse)
    return [
        run
        for run in list_completed_runs(warehouse.files, cleaned)
        if run not in loaded_runs
    ]


def load_runs(warehouse: Warehouse, cleaned: str, runs: Sequence[str]) -> None:
    """Load the given run folders under `cleaned` in one transaction, creating the landing table if needed."""
    with warehouse.change("land") as change:
        land_files(change, CsvFiles.below(warehouse.spark, cleaned, runs))
        for run in runs:
            change.notes.setdefault(
                _LOADED_RUN_PREFIX + run, load_part_label(change.loaded_at)
            )


def file_history(warehouse: Warehouse) -> DataFrame:
    """Return the load number, loaded and rejected row counts, and event time range of each loaded file."""
    files = warehouse.table(LOADED_FILES)
    # The unpartitioned window only processes one row per load.
    loads = (
        files.select("loaded_at")
        .distinct()
        .withColumn("load_no", row_number().over(Window.orderBy("loaded_at")))
    )
    landed_df = warehouse.table(LANDING).select(
        "file_path", "event_time", lit(True).alias("is_landed")
    )
    return (
        union_all(
            [
                skew_join(files, loads, ["loaded_at"]),
                landed_df,
                warehouse.table(REJECTED_LINES),
            ]
        )
        .groupBy("file_path")
        .agg(
            F.min("load_no").alias("load_no"),
            count("is_landed").alias("rows_loaded"),
            count("reason").alias("rows_rejected"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def bulk_load(warehouse: Warehouse, cleaned: str) -> None:
    """Load each new run folder in its own transaction and show a preview of the landing table."""
    with warehouse.change("create landing") as change:
        create_landing(change)
    for run in list_unloaded_runs(warehouse, cleaned):
        load_runs(warehouse, cleaned, [run])
    warehouse.table(LANDING).show(PREVIEW_ROWS)


def quarantine_bad_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Validate numbered lines without loading them, then quarantine and return the invalid ones."""
    columns = ("file_path", "line_no", "reason", "bad_column", "line")
    # Use a generator: a filter would be pushed down below the parsing and repeat it for every check.
    rejected_rows = inline(when(isnotnull("reason"), array(struct(*columns))))
    with warehouse.change("validate") as change:
        return change.append(
            REJECTED_LINES, validate_lines(data_lines(lines)).select(rejected_rows)
        )


def backfill_brands(warehouse: Warehouse) -> None:
    """Replace null brands in the landing table with 'other'. The old rows stay visible until the rewrite commits."""
    with warehouse.change("backfill brands") as change:
        if not change.table(LANDING).filter(isnull("brand")).isEmpty():
            change.append(
                LANDING, change.consume(LANDING).withColumn("brand", brand_or_default())
            )
