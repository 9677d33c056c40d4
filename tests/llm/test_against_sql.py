"""Check that corpus queries with a plain SQL equivalent return the same rows as that SQL does in DuckDB."""

import duckdb
import pytest

from benchlake.catalog import discover_queries
from benchlake.llm import queries
from benchlake.llm.corpus import SCHEMAS
from benchlake.plain_sql import has_plain_sql, load_plain_sql
from benchlake.sources.tables import table_path
from tests.support import assert_same_rows

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries(queries).items()
    if has_plain_sql(name)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_plain_sql(spark, sample_dir, name):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(table_path(sample_dir, table)).create_view(table)
    expected = connection.sql(load_plain_sql(name))
    result_df = QUERIES_WITH_SQL[name](spark, sample_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
