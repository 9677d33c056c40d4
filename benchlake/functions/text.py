"""Strict parsers for manually edited and delimited text.

Spark's casts accept padding, suffixes such as `1d` and partial dates, so each parser validates the format
first. Invalid text returns null instead of raising an error.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    sha2,
    split,
    substring,
    unhex,
    when,
)

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse `text` as an integer, returning null if it is malformed or overflows `data_type`."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_number(text: Column) -> Column:
    """Parse `text` in decimal or scientific notation as a double."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def exact_cast_pattern(data_type: str) -> str:
    """Return a regex for text that casts to an integer, date or decimal(p,s) without rounding or filling in parts.

    It also matches the empty string and a lone sign or decimal point, which the cast itself rejects.
    """
    if data_type in ("smallint", "int", "bigint"):
        return "[+-]?[0-9]*"
    if data_type == "date":
        return "(?:[0-9]{4}-[0-9]{2}-[0-9]{2})?"
    decimal_match = re.fullmatch(r"decimal\(\d+,(\d+)\)", data_type)
    if decimal_match is None:
        raise ValueError(f"cannot read {data_type} from text")
    return rf"[+-]?[0-9]*(?:\.[0-9]{{0,{decimal_match[1]}}}+0*)?"


def truncate_to_int(number: Column) -> Column:
    """Truncate `number` toward zero to an int, returning null on overflow."""
    return number.try_cast("int")


def int_or_zero(text: Column) -> Column:
    """Parse `text` as a number and truncate it toward zero, defaulting to 0."""
    return coalesce(truncate_to_int(parse_number(text)), lit(0))


def trim_blanks(text: Column) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return btrim(text, lit(" \t"))


def split_lines(text: Column) -> Column:
    """Split `text` on LF or CRLF line endings."""
    return split(text, r"\r?\n")


def csv_field_pattern(delimiter: str) -> str:
    """Return a regex for a CSV field with balanced double quotes, ending at the first unquoted delimiter."""
    unquoted_pattern = f'[^{re.escape(delimiter)}"]*'
    return f'{unquoted_pattern}(?:"[^"]*"{unquoted_pattern})*+'


def split_outside_quotes(text: Column, delimiter: str) -> Column:
    """Split `text` on delimiters outside double quotes, preserving the quotes."""
    field_pattern = f"({csv_field_pattern(delimiter)}){re.escape(delimiter)}"
    quote_aware_fields = regexp_extract_all(
        concat(text, lit(delimiter)), lit(field_pattern)
    )
    return when(text.contains('"'), quote_aware_fields).otherwise(
        split(text, re.escape(delimiter))
    )


def csv_value(field: Column) -> Column:
    """Unquote and unescape a CSV field. An empty, unquoted field returns null."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).when(
        field != "", field
    )


def fingerprint(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of `text`, used in place of long text to reduce shuffle size."""
    return unhex(sha2(text, 256))
