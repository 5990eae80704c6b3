"""Strict validation and parsing of raw CSV lines.

Spark's ``from_csv`` accepts misplaced quotes, parses numbers and timestamps leniently, and corrupts some lines
containing ``#``. Lines are therefore validated and split with regular expressions inside the JVM. The quantifiers
never backtrack, so matching takes linear time and constant stack space regardless of line length.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    bool_or,
    concat,
    lit,
    regexp_extract_all,
    replace,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StructType, TimestampNTZType

# Tokens that represent a missing value in source files.
NULL_TOKENS = ("", "NA", "NaN")

# Fallback type for a column with no values to infer from.
DEFAULT_INFERRED_TYPE = "double"

_QUOTED_CONTENT_PATTERN = '(?>[^"]*)(?:""[^"]*)*+'
_UNQUOTED_FIELD_PATTERN = '(?>[^",]*)'
FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|{_UNQUOTED_FIELD_PATTERN})'
NUMBER_PATTERN = r"-?\d++(?:\.\d++)?+"

_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR_PATTERN = (
    r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
)
TIMESTAMP_PATTERN = rf"(?:\d{{4}}-(?:{_MONTH_DAY_PATTERN})|(?:{_LEAP_YEAR_PATTERN})-02-29) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def is_missing(field: Column) -> Column:
    """Check whether the field is a null token."""
    return field.isin(*NULL_TOKENS)


def inferred_type(field: Column) -> Column:
    """Aggregate: infer ``bigint`` for integers, ``double`` if there are also decimals or null tokens, else ``string``."""
    missing = is_missing(field)
    return (
        when(bool_or(~missing & ~field.rlike(rf"\A{NUMBER_PATTERN}\z")), "string")
        .when(bool_or(missing | field.contains(".")), "double")
        .otherwise("bigint")
    )


def is_well_quoted(line: Column) -> Column:
    """Check whether every quote in the line opens a field, closes it or is escaped by doubling inside it."""
    return line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z")


def split_fields(line: Column, blank_missing: bool = False) -> Column:
    """Split a correctly quoted line into fields and strip outer quotes; use :func:`undouble_quotes` for inner ones.

    Whitespace is preserved and backslashes are literal. With ``blank_missing``, null tokens become empty strings.
    """
    field_pattern = (
        f'"?+((?<="){_QUOTED_CONTENT_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"?+,'
    )
    null_pattern = "|".join(NULL_TOKENS)
    pattern = (
        f'(?:{null_pattern}|"(?:{null_pattern})"),|{field_pattern}'
        if blank_missing
        else field_pattern
    )
    return regexp_extract_all(concat(line, lit(",")), lit(pattern), 1)


def undouble_quotes(field: Column) -> Column:
    """Unescape the doubled quotes in a quoted field."""
    return replace(field, lit('""'), lit('"'))


def is_parseable(line: Column, schema: StructType) -> Column:
    """Check whether the line is a single valid record for a schema of string, double and timestamp columns."""
    return _matches_schema(
        line,
        schema,
        {TimestampNTZType(): TIMESTAMP_PATTERN, DoubleType(): NUMBER_PATTERN},
    )


def parse_error_reason(line: Column, schema: StructType) -> Column:
    """Return the first check that an unparseable line fails: ``shape``, ``time`` or ``number``."""
    return (
        when(
            _matches_schema(line, schema, {TimestampNTZType(): TIMESTAMP_PATTERN}),
            "number",
        )
        .when(_matches_schema(line, schema, {}), "time")
        .otherwise("shape")
    )


def _matches_schema(
    line: Column, schema: StructType, patterns: Mapping[DataType, str]
) -> Column:
    """Check whether the line has one field per column, each a null token or a match for its type's pattern."""

    def build_field_pattern(data_type: DataType) -> str:
        if data_type not in patterns:
            return FIELD_PATTERN
        value_pattern = "|".join((patterns[data_type], *NULL_TOKENS))
        return f'(?:{value_pattern}|"(?:{value_pattern})")'

    return line.rlike(
        r"\A"
        + ",".join(build_field_pattern(field.dataType) for field in schema)
        + r"\z"
    )
