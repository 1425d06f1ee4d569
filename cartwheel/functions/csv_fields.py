"""Parse CSV lines into fields and typed values using built-in Spark expressions.

Spark's casts are lenient (they accept `' 7'`, `'1.5d'`, and `'2024'` as a timestamp), so strings are validated
against the documented format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

from cartwheel.schemas import NULL_STRINGS

# The regex that a string must match before it is cast to each type.
_TYPE_PATTERNS = {
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "double": r"-?\d+(\.\d+)?([eE][+-]?\d+)?",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?( UTC|Z)?",
}

# Matches a comma and the quoted or unquoted field after it. Possessive quantifiers avoid stack overflow on long fields.
_FIELD_PATTERN = r',(?:"([^"]*+(?:""[^"]*+)*+)"(?=,|\z)|([^,]*+))'


def split_fields(column: str) -> Column:
    """Split a CSV line into a variable-length array of unquoted fields."""
    line = col(column)
    # A line never contains a newline, so it is safe to use one as a temporary field delimiter.
    delimited = regexp_replace(concat(lit(","), line), _FIELD_PATTERN, "\n$1$2")
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unquoted, "\n")).otherwise(split(line, ","))


def field_position(header: str, name: str) -> Column:
    """Return the zero-based index of the header field that exactly matches `name`, or -1 if there is none."""
    return array_position(header, name).cast("int") - 1


def parse_value(text: Column, data_type: str) -> Column:
    """Cast `text` to the SQL type `data_type`, returning null if it is empty or unparseable."""
    if data_type == "string":
        return when(text != "", text)
    return when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def normalize_nulls(text: Column) -> Column:
    """Convert empty strings and the loader's null markers (`NULL_STRINGS`) to null."""
    return when(~text.isin("", *NULL_STRINGS), text)
