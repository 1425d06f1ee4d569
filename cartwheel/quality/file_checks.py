"""Checks on delivered files before cleaning. Inputs have one row per line: file_path, line_no and line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    posexplode,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from cartwheel.functions.csv_fields import parse_value, split_fields
from cartwheel.operators.ordered import with_running_aggregates
from cartwheel.operators.skew import skew_join
from cartwheel.plans.cleaning import bind_by_header
from cartwheel.schemas import EVENT_FIELDS, RAW_COLUMNS
from cartwheel.sources.csv_files import IS_DATA, data_lines, header_lines
from cartwheel.sources.scratch import materialize

_IS_ELIGIBLE_FILE = "startswith(file_path, 'raw_data/') AND endswith(file_path, '.csv')"
_LINES_PER_BLOCK = 8192

# Candidate column types, narrowest first. Each of the three numeric types is a widening of those before it.
_INFERRED_TYPES = ("int", "bigint", "double", "timestamp", "string")
_INT, _BIGINT, _DOUBLE, _TIMESTAMP, _STRING = range(len(_INFERRED_TYPES))


def intake_report(lines: DataFrame) -> DataFrame:
    """Report each file's eligibility for cleaning, its header drift, and the file it duplicates, if any.

    `lines` must also have drop_no: among files with identical data lines, the earliest delivered is the original.
    """
    header = split_fields("header")
    header_status = (
        when(
            isnull("header") | (size(array_except(lit(list(RAW_COLUMNS)), header)) > 0),
            "missing_columns",
        )
        .when(size(header) > len(RAW_COLUMNS), "extra_columns")
        .when(header != lit(list(RAW_COLUMNS)), "reordered")
        .otherwise("ok")
    )
    files = materialize(
        _fingerprints(lines).join(
            header_lines(lines).selectExpr("file_path", "line AS header"),
            "file_path",
            "left",
        )
    )
    content_keys = ["data_lines", "fingerprint"]
    originals = (
        files.filter("data_lines > 0")
        .groupBy(*content_keys)
        .agg(min_by("file_path", struct("drop_no", "file_path")).alias("original"))
    )
    return skew_join(files, originals, content_keys, "left").select(
        "file_path",
        expr(_IS_ELIGIBLE_FILE).alias("picked"),
        "data_lines",
        header_status.alias("header_status"),
        nullif("original", "file_path").alias("copy_of"),
    )


def _fingerprints(lines: DataFrame) -> DataFrame:
    """Return each file's first drop, data line count and an order-sensitive 128-bit fingerprint of those lines.

    Each line is hashed with its position among the data lines and the hashes are combined with XOR, so no task has to
    process a whole file. Only hashes are shuffled, never the text.
    """
    hashes = {"low": xxhash64("line"), "high": xxhash64(lit("high"), "line")}
    hashed = lines.withColumns({"is_data": expr(IS_DATA), **hashes}).drop("line")
    block = floor(col("line_no") / _LINES_PER_BLOCK)
    numbered = with_running_aggregates(
        hashed,
        ["file_path"],
        ["line_no"],
        block,
        sums={"place": col("is_data").cast("int")},
    )
    fingerprint = (
        bit_xor(when(col("is_data"), xxhash64(name, "place"))).alias(name)
        for name in hashes
    )
    return numbered.groupBy("file_path").agg(
        F.min("drop_no").alias("drop_no"),
        count_if("is_data").alias("data_lines"),
        struct(*fingerprint).alias("fingerprint"),
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, for every file eligible for cleaning.

    Each value's type is inferred separately; the narrowest and widest of these determine the column type.
    """
    eligible_lines = lines.filter(_IS_ELIGIBLE_FILE)

    def explode_fields(df: DataFrame, output_column: str) -> DataFrame:
        return df.select(
            "file_path",
            posexplode(split_fields("line")).alias("position", output_column),
        )

    narrowest, widest = F.min("type"), F.max("type")
    common_type = when((widest <= _DOUBLE) | (narrowest == widest), widest)
    column_stats = (
        explode_fields(data_lines(eligible_lines), "text")
        .filter("text <> ''")
        .withColumn("type", _narrowest_type(col("text")))
        .groupBy("file_path", "position")
        .agg(count("*").alias("value_count"), common_type.alias("type"))
    )
    return (
        explode_fields(header_lines(eligible_lines), "column_name")
        .join(column_stats, ["file_path", "position"], "left")
        .select(
            "file_path",
            (col("position") + 1).alias("field_no"),
            "column_name",
            coalesce("value_count", lit(0)).alias("value_count"),
            get(lit(list(_INFERRED_TYPES)), coalesce("type", lit(_STRING))).alias(
                "inferred_type"
            ),
        )
    )


def _narrowest_type(text: Column) -> Column:
    # An integer fits in 32 bits if and only if shifting it right by 31 bits gives 0 or -1.
    needs_64_bits = ~shiftright(parse_value(text, "bigint"), 31).isin(0, -1)
    return coalesce(
        get(lit([_INT, _BIGINT]), needs_64_bits.cast("int")),
        when(parse_value(text, "double").isNotNull(), _DOUBLE),
        when(parse_value(text, "timestamp_ntz").isNotNull(), _TIMESTAMP),
        lit(_STRING),
    )


def lost_values(lines: DataFrame) -> DataFrame:
    """Count the unparseable timestamps, ids and prices that cleaning sets to null, per eligible file and column.

    Cleaning never rejects a line, so these failures are otherwise silent. The line number and raw text of the first
    failure are included.
    """

    def detect_parse_failure(name: str, data_type: str) -> Column:
        text = col(name)
        is_unparseable = (text != "") & parse_value(text, data_type).isNull()
        return when(
            is_unparseable, struct(lit(name).alias("column_name"), text.alias("text"))
        )

    failures = array(
        *(
            detect_parse_failure(name, data_type)
            for name, data_type in EVENT_FIELDS.items()
            if data_type != "string"
        )
    )
    return (
        bind_by_header(
            lines.filter(_IS_ELIGIBLE_FILE), materialize(header_lines(lines))
        )
        .select("file_path", "line_no", inline(failures))
        .filter(isnotnull("text"))
        .groupBy("file_path", "column_name")
        .agg(
            count("*").alias("lost_values"),
            F.min("line_no").alias("first_line_no"),
            min_by("text", "line_no").alias("first_text"),
        )
    )
