"""Strict parsers for unvalidated JSON text, and a JSON serializer."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    struct,
    to_json,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "torn",
}


def struct_ddl(fields: Mapping[str, str]) -> str:
    """Build the DDL string for a struct with the given field names and types."""
    return (
        "struct<"
        + ", ".join(f"`{name}`: {data_type}" for name, data_type in fields.items())
        + ">"
    )


def parse_json_object(text: Column, data_type: str) -> Column:
    """Parse `text` as a struct or map, returning null unless the entire string is exactly one JSON object.

    Spark's JSON functions ignore anything after the first value, so the text is wrapped in an envelope
    that only parses intact if there is no trailing content. Declare fields as string or variant,
    which accept any value. For duplicate keys, a struct keeps the last value.
    """
    envelope = from_json(
        concat(lit('{"items":['), text, lit(',null],"closed":true}')),
        f"items array<{data_type}>, closed boolean, torn string",
        _STRICT_JSON_OPTIONS,
    )
    valid_envelopes = F.filter(
        array(envelope), lambda e: e.closed & e.torn.isNull() & (size(e.items) == 2)
    )
    return get(get(valid_envelopes, 0).items, 0)


def is_object(text: Column) -> Column:
    """Check whether the entire string is exactly one JSON object."""
    return parse_json_object(text, "struct<any: string>").isNotNull()


def json_number(variant: Column) -> Column:
    """Cast a variant holding a JSON number to double. Other values, including numeric strings, return null."""
    return when(
        schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        variant.try_cast("double"),
    )


def to_json_document(**fields: Column) -> Column:
    """Serialize the given fields to a JSON object, including null fields."""
    return to_json(build_struct(**fields), {"ignoreNullFields": "false"})


def build_struct(**fields: Column) -> Column:
    """Build a struct from the given named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))
