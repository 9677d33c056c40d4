"""Tests for timed benchmark suite runs and SQL generation from query templates."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from benchlake.operators.frames import create_literal_df
from benchlake.plain_sql import load_plain_sql
from benchlake.sources.tables import read_table, table_path
from benchlake.suite import queries, runner, scripts, statements
from benchlake.timings.collect import read_timings
from benchlake.workload.periods import date_window_totals
from tests.support import assert_same_rows, connect_duckdb, collect_sorted_rows


def expected_row_counts(data_dir, query_names):
    return {
        name: len(connect_duckdb(data_dir).sql(load_plain_sql(name)).fetchall())
        for name in query_names
    }


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_short_suite_row_counts_match_duckdb(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = queries.timed_query_suite(spark, data_dir).orderBy("query_no").collect()
    assert [row[:4] for row in rows] == [
        (*entry, "mainline", 1) for entry in enumerate(queries.SHORT_SUITE, 1)
    ]
    assert {row.query_name: row.result_rows for row in rows} == expected_row_counts(
        data_dir, queries.SHORT_SUITE
    )
    assert all(row.elapsed_ms > 0 for row in rows)


def test_full_suite_runs_on_prepared_tables(spark, awkward_dir, tmp_path):
    runner.prepare_tables(spark, awkward_dir, f"{tmp_path}/data")
    timings = runner.run_suite(
        spark, f"{tmp_path}/data", queries.FULL_SUITE, "next", 1, f"{tmp_path}/csv"
    ).collect()
    assert {row.query_name: row.result_rows for row in timings} == expected_row_counts(
        awkward_dir, queries.FULL_SUITE
    )


def test_column_error_aborts_suite_and_preserves_earlier_timings(spark, tmp_path):
    suite = {
        "fine": lambda spark, _: spark.range(3),
        "failing": lambda spark, _: spark.range(3).withColumn(
            "last", raise_error("broken")
        ),
        "never_run": lambda spark, _: pytest.fail("the pass went on"),
    }
    with pytest.raises(PySparkException, match="broken"):
        runner.run_suite(spark, "", suite, "fix/a", 10, str(tmp_path))
    assert len(list(tmp_path.glob("file_set=fix_a-*/scale_gb=10/*.csv"))) == 1
    stored_df = read_timings(spark, str(tmp_path)).select(
        "query_no", "file_name", "revision", "result_rows"
    )
    assert_same_rows(stored_df, [(1, "fine", "fix/a", 3)])


def test_every_template_generates_runnable_script(spark, sample_dir, tmp_path):
    generated_df = queries.generate_query_texts(spark, sample_dir)
    templates_df = (
        read_table(spark, sample_dir, "suite_files")
        .where("path LIKE '%.tpl'")
        .selectExpr("path", "true")
    )
    assert_same_rows(
        generated_df.select("path", "runnable"), collect_sorted_rows(templates_df)
    )
    assert collect_sorted_rows(generated_df) == collect_sorted_rows(
        queries.generate_query_texts(spark, sample_dir)
    )
    assert collect_sorted_rows(generated_df) != collect_sorted_rows(
        queries.generate_query_texts(spark, sample_dir, seed=1)
    )
    session = scripts.create_session_with_views(
        spark,
        {name: table_path(sample_dir, name) for name in runner.CLUSTERING_COLUMNS},
    )
    scripts_df = generated_df.selectExpr(
        "query_no || '.sql' AS path", "query_text AS body"
    )
    assert {
        row.status
        for row in scripts.run_scripts(
            session, scripts_df, "next", 1, str(tmp_path)
        ).collect()
    } == {"ok"}


def test_generate_scripts_substitutes_parameters_and_rewrites_intervals(spark):
    templates = [
        (
            "queries/query1.tpl",
            "define N = random(5, 5, uniform);\r\n define _LIMIT=7; \ndefine T = text('a');\n"
            "(d - [N] days, '[T]') [_LIMITC];\n",
        ),
        (
            "query90.tpl",
            "define BAD = random(2, 1, uniform);\nSELECT [BAD], (d+30 DAYS) [_LIMITC]",
        ),
    ]
    generated_df = statements.generate_scripts(
        create_literal_df(spark, templates, "path string, body string"), 1
    )
    assert_same_rows(
        generated_df.select("parameters", "query_text", "runnable"),
        [
            ("N=5, _LIMIT=7, T=a", "(d - INTERVAL '5' DAY, 'a') LIMIT 7", True),
            ("", "SELECT [BAD], (d+ INTERVAL '30' DAY)", False),
        ],
    )


def test_date_window_parameters_are_safe_from_sql_injection(spark, awkward_dir):
    sales_df = read_table(spark, awkward_dir, "channel_sales")
    day = date(2021, 11, 15)
    result_df = date_window_totals(
        sales_df, [(day, 0, "web"), (day, 0, "web"), (day, 0, "web' OR 'a' = 'a")]
    )
    expected_count = sales_df.where(
        (col("channel") == "web") & (col("sold_date") == day)
    ).count()
    assert_same_rows(
        result_df.select("channel", "lines"),
        [("web", expected_count), ("web' OR 'a' = 'a", 0)],
    )
