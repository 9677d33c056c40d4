"""Check the sample kit's load against a pure-Python reference load, and its queries against DuckDB on that data."""

import re
from collections import defaultdict
from datetime import date
from decimal import Decimal

import duckdb
import pyarrow as pa
import pytest

from benchlake.functions.sql_text import split_script
from benchlake.sources.snapshots import get_current_folder
from benchlake.sources.tables import read_table
from benchlake.suite.scripts import run_scripts, create_session_with_views
from benchlake.warehouse.load import describe_columns
from benchlake.warehouse.queries import load_kit
from tests.support import assert_same_rows, connect_duckdb

FIELD_PATTERN = r'("(?:[^"]|"")*"|[^|"]*)\|'


def typed(field, data_type):
    """Cast a raw field to the given type, raising if it is malformed or out of range."""
    text = field[1:-1].replace('""', '"') if field.startswith('"') else field
    if not field or data_type == "string":
        return text if field else None
    if data_type == "date":
        return date.fromisoformat(text)
    if data_type.startswith("decimal"):
        precision, scale = map(int, re.findall(r"\d+", data_type))
        value = Decimal(text)
        limit = 10 ** (precision - scale)
    else:
        value = int(text)
        limit = 2**31 if data_type == "int" else 2**63
    if abs(value) >= limit:
        raise OverflowError(text)
    return value


def parse_line(raw, table):
    """Parse a line into a dict keyed by column, or return None if it is malformed or violates a constraint."""
    line = raw.decode("latin-1").removesuffix("|") + "|"
    if not re.fullmatch(FIELD_PATTERN * len(table.fields), line):
        return None
    try:
        row = dict(
            zip(
                table.fields,
                map(typed, re.findall(FIELD_PATTERN, line), table.fields.values()),
                strict=True,
            )
        )
    except (ValueError, ArithmeticError):
        return None
    lengths_valid = all(
        len(row[name] or "") <= max_length for name, max_length in table.lengths.items()
    )
    return (
        row
        if lengths_valid and all(row[name] is not None for name in table.required)
        else None
    )


def reference_load(lines_by_file, table):
    loaded_rows, seen_keys = [], set()
    for name in sorted(
        name
        for name in lines_by_file
        if re.fullmatch(rf"{table.name}_\d+_\d+\.dat", name)
    ):
        rows = [parse_line(raw, table) for raw in lines_by_file[name]]
        keys = {tuple(row[column] for column in table.key) for row in rows if row}
        if all(rows) and (not table.key or len(keys - seen_keys) == len(rows)):
            loaded_rows += rows
            seen_keys |= keys
    return {column: [row[column] for row in loaded_rows] for column in table.fields}


@pytest.fixture(scope="module")
def loads(spark, sample_dir, tmp_path_factory):
    """Return the Spark load's target path, the table definitions, and the column values from the reference load."""
    target = str(tmp_path_factory.mktemp("kit"))
    lines_by_file = defaultdict(list)
    tables = load_kit(spark, sample_dir, target)
    for name, _, raw in (
        connect_duckdb(sample_dir)
        .sql("FROM dat_lines UNION ALL FROM more_dat_lines")
        .fetchall()
    ):
        lines_by_file[name].append(raw)
    return (
        target,
        tables,
        {table.name: reference_load(lines_by_file, table) for table in tables},
    )


def test_column_stats_match_reference_load(spark, loads):
    target, tables, reference_data = loads
    expected = [
        (name, column, len(values), values.count(None), len(set(values) - {None}))
        for name, columns in reference_data.items()
        for column, values in columns.items()
    ]
    stats_df = describe_columns(spark, target, tables)
    assert len(tables) == 25
    assert_same_rows(
        stats_df.select(
            "table_name", "column_name", "rows_loaded", "nulls", "distinct_values"
        ),
        expected,
    )


def test_row_counts_and_control_totals_match_duckdb(spark, sample_dir, loads, tmp_path):
    target, tables, reference_data = loads
    connection, expected = duckdb.connect(), []
    for table in tables:
        casts = ", ".join(
            f"{column}::{data_type} AS {column}"
            for column, data_type in table.fields.items()
        )
        connection.from_arrow(pa.table(reference_data[table.name])).select(
            casts
        ).create(table.name)
    scripts_df = read_table(spark, sample_dir, "suite_files").where(
        "path LIKE 'schema_queries/%.sql'"
    )
    for path, body in scripts_df.collect():
        for statement_no, statement in enumerate(split_script(body), start=1):
            try:
                rows = connection.sql(
                    re.sub(r"([-+] \d+) days\)", r"\1)", statement)
                ).fetchall()
                expected.append(
                    (path, statement_no, len(rows), sum(row[-1] or 0 for row in rows))
                )
            except duckdb.CatalogException:
                expected.append((path, statement_no, None, None))
    kit_session = create_session_with_views(
        spark,
        {
            name: get_current_folder(spark, f"{target}/{name}")
            for name in reference_data
        },
    )
    outcomes_df = run_scripts(kit_session, scripts_df, "next", 1, str(tmp_path))
    assert sorted(
        outcomes_df.select(
            "path", "statement_no", "result_rows", "control_total"
        ).collect()
    ) == sorted(expected)
