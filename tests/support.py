"""Helpers for building test tables and comparing results."""

import math
import re
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from benchlake.plain_sql import load_plain_sql
from benchlake.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "decimal(7,2)": pa.decimal128(7, 2),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Force multiple partitions and disable automatic broadcast joins so small inputs behave like large tables.
MULTI_PARTITION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "8k",
    "spark.sql.files.openCostInBytes": "1k",
    "spark.sql.shuffle.partitions": "5",
}


def write_table(path, table_name, rows):
    """Write dictionaries to a Parquet file using the schema of `table_name`; missing columns are null."""
    columns = re.findall(r"(\w+) (\w+(?:\(.*?\))?)", SCHEMAS[table_name])
    schema = pa.schema({column: ARROW_TYPES[dtype] for column, dtype in columns})
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), path, row_group_size=max(1, len(rows) // 4)
    )


def write_tables(data_dir, tables):
    """Write every table to `data_dir` and return its path; tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        write_table(table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    return connection


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows):
    """Sort rows by their non-float values first, so floating-point error does not affect the order."""

    def sort_key(row):
        exact_values = [
            (value is None, repr(value))
            for value in row
            if not isinstance(value, float | None)
        ]
        return (
            exact_values,
            [value is None for value in row],
            [f"{value:.6e}" for value in row if isinstance(value, float)],
        )

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected):
    actual = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sort_rows(actual)
    )
    expected = sort_rows(expected)

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return type(a) is type(b) and a == b

    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, query_name, data_dir):
    """Assert that `df` has the same columns and rows as the reference SQL query, and return the row count."""
    expected = connect_duckdb(data_dir).sql(load_plain_sql(query_name))
    rows = expected.fetchall()
    assert df.columns == expected.columns
    assert_same_rows(df, rows)
    return len(rows)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def executed_plan(df):
    """Return the physical plan as text. After `df` has been collected, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
