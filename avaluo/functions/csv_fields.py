"""Strict splitting and type parsing of individual CSV records.

``from_csv`` silently repairs malformed quoting and parses numbers and dates leniently. These
expressions return null instead, so that ingestion can detect and quarantine such records.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from avaluo.functions.columns import ColumnOrName, column
from avaluo.functions.numbers import finite_or_null

# Possessive quantifiers never backtrack, avoiding stack overflow and quadratic time on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
_WHOLE_NUMBER_PATTERN = r"^(-?[0-9]+)(\.0+)?\z"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

NOT_A_NUMBER = "NaN"


def split_file(content: ColumnOrName) -> Column:
    """Split a file into records, skipping blank lines. A misquoted record ends at end of line."""
    field_pattern = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
    record_pattern = rf"(?:{field_pattern},)*+{field_pattern}(?![^\r\n])|[^\r\n]++"
    return regexp_extract_all(
        content, lit(rf"(?![\r\n\uFEFF]|\z)(?:{record_pattern})"), 0
    )


def split_record(record: ColumnOrName) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed.

    Quoted fields may contain commas, doubled quotes and line breaks. Backslashes are literal.
    """
    terminated = concat(record, lit(","))
    fields = regexp_extract_all(terminated, lit(rf"\G({_FIELD_PATTERN}),"), 1)
    return when(
        terminated.rlike(rf"^(?:(?:{_FIELD_PATTERN}),)++\z"),
        transform(fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    unquoted = field.substr(lit(2), length(field) - 2)
    unescaped = replace(unquoted, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def is_integer(text: ColumnOrName) -> Column:
    """Check for an optional minus sign and at most 18 digits, which always fit in 64 bits."""
    return column(text).rlike(r"^-?[0-9]{1,18}\z")


def is_decimal(text: ColumnOrName) -> Column:
    """Check for an optional minus sign, digits and an optional fractional part."""
    return column(text).rlike(_DECIMAL_PATTERN)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal as a finite double; null if invalid."""
    return when(is_decimal(text), finite_or_null(column(text).try_cast("double")))


def parse_whole(text: ColumnOrName) -> Column:
    """Parse an integer such as ``7`` or ``7.0`` as a bigint; null if invalid or out of range."""
    digits = regexp_extract(text, _WHOLE_NUMBER_PATTERN, 1)
    return when(digits != "", digits.try_cast("bigint"))


def parse_flag(text: ColumnOrName) -> Column:
    """Parse a 0/1 flag as an int; null for any other value."""
    value = parse_whole(text)
    return when(value.isin(0, 1), value.try_cast("int"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` with optional ``HH:mm:ss`` as a ``timestamp_ntz``; null if invalid."""
    return when(
        column(text).rlike(_DATE_PATTERN), column(text).try_cast("timestamp_ntz")
    )
