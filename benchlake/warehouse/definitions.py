"""Target table definitions for chunk loads: four built-in tables, or tables parsed from DDL scripts."""

import re
from collections.abc import Iterable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql.types import CharType, StructType, VarcharType

from benchlake.functions.sql_text import split_script
from benchlake.sources.chunks import ChunkTable

CUSTOMER = ChunkTable(
    "customer",
    {
        "c_customer_sk": "bigint",
        "c_customer_id": "string",
        "c_current_addr_sk": "bigint",
        "c_first_name": "string",
        "c_last_name": "string",
        "c_birth_country": "string",
        "c_last_review_date": "date",
        "c_email_address": "string",
    },
    key=("c_customer_sk",),
)
CUSTOMER_ADDRESS = ChunkTable(
    "customer_address",
    {
        "ca_address_sk": "bigint",
        "ca_street_name": "string",
        "ca_city": "string",
        "ca_state": "string",
        "ca_zip": "string",
    },
    key=("ca_address_sk",),
)
STORE_SALES = ChunkTable(
    "store_sales",
    {
        "ss_sold_date_sk": "bigint",
        "ss_item_sk": "bigint",
        "ss_customer_sk": "bigint",
        "ss_ticket_number": "bigint",
        "ss_quantity": "int",
        "ss_sales_price": "decimal(7,2)",
        "ss_net_profit": "decimal(7,2)",
    },
    key=("ss_item_sk", "ss_ticket_number"),
)
STORE_RETURNS = ChunkTable(
    "store_returns",
    {
        "sr_returned_date_sk": "bigint",
        "sr_item_sk": "bigint",
        "sr_customer_sk": "bigint",
        "sr_ticket_number": "bigint",
        "sr_return_quantity": "int",
        "sr_return_amt": "decimal(7,2)",
    },
    key=("sr_item_sk", "sr_ticket_number"),
)
CHUNK_TABLES = (CUSTOMER, CUSTOMER_ADDRESS, STORE_SALES, STORE_RETURNS)

_CREATE_TABLE_PATTERN = re.compile(
    r"(?s)create\s+table\s+(?:if\s+not\s+exists\s+)?(\w+)\s*\((.*)\)"
)
_PRIMARY_KEY_PATTERN = re.compile(r",\s*primary\s+key\s*\(([^)]*)\)")
_CREATE_INDEX_PATTERN = re.compile(r"create\s+index\s+\w+\s+on\s+(\w+)\s*\(([^)]*)\)")
_STRING_TYPE_PATTERN = re.compile(r"(?<=\w)\s+(?:text|time)\b")


class Schema(NamedTuple):
    """Parsed table definitions, plus any CREATE INDEX statements that reference an unknown table or column."""

    tables: tuple[ChunkTable, ...]
    invalid_indexes: tuple[str, ...] = ()


def parse_schema(scripts: Iterable[str]) -> Schema:
    """Parse the CREATE TABLE and CREATE INDEX statements in a benchmark kit's DDL scripts, ignoring all others.

    Spark parses the column lists. It has no native keys, length limits or indexes, so these become validation rules
    and data layout at load time. Fixed-width text and TIME columns are stored as strings.
    """
    statements = [
        statement.lower().replace('"', "")
        for script in scripts
        for statement in split_script(script)
    ]
    tables = {
        match[1]: _parse_table_definition(*match.groups())
        for match in map(_CREATE_TABLE_PATTERN.fullmatch, statements)
        if match
    }
    invalid_indexes = []
    for match in filter(None, map(_CREATE_INDEX_PATTERN.fullmatch, statements)):
        table = tables.get(match[1])
        columns = _parse_column_names(match[2])
        if table is None or not set(columns) <= set(table.fields):
            invalid_indexes.append(match[0])
        elif columns not in table.indexes:
            tables[table.name] = replace(table, indexes=(*table.indexes, columns))
    return Schema(tuple(tables.values()), tuple(invalid_indexes))


def _parse_table_definition(name: str, body: str) -> ChunkTable:
    schema = StructType.fromDDL(
        _STRING_TYPE_PATTERN.sub(" string", _PRIMARY_KEY_PATTERN.sub("", body))
    )
    primary_key = (
        _parse_column_names(match[1])
        if (match := _PRIMARY_KEY_PATTERN.search(body))
        else ()
    )
    lengths = {
        field.name: field.dataType.length
        for field in schema
        if isinstance(field.dataType, CharType | VarcharType)
    }
    return ChunkTable(
        name,
        {
            field.name: (
                "string" if field.name in lengths else field.dataType.simpleString()
            )
            for field in schema
        },
        primary_key,
        required=tuple(
            field.name
            for field in schema
            if not field.nullable or field.name in primary_key
        ),
        lengths=lengths,
    )


def _parse_column_names(column_list: str) -> tuple[str, ...]:
    return tuple(re.match(r"\s*(\w*)", column)[1] for column in column_list.split(","))
