"""Tests for chunk file generation and loading, and for approximate statistics."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from benchlake.plain_sql import load_plain_sql
from benchlake.sources import chunks
from benchlake.sources.snapshots import get_current_folder, read_current
from benchlake.sources.tables import read_table
from benchlake.warehouse import generate, load, queries
from benchlake.warehouse.definitions import CHUNK_TABLES, CUSTOMER
from benchlake.warehouse.statistics import KEY_COLUMNS
from tests.support import (
    MULTI_PARTITION_CONF,
    assert_same_rows,
    connect_duckdb,
    executed_plan,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def items(spark, awkward_dir):
    return read_table(spark, awkward_dir, "item_dim")


def test_generated_rows_are_complete_and_evenly_distributed(spark, sample_dir):
    rows = queries.generate_benchmark_data(spark, sample_dir).collect()
    row_count = read_table(spark, sample_dir, "channel_sales").count()
    assert sorted(row.row_id for row in rows) == list(range(1, row_count + 1))
    assert all(row.child == 1 + (row.row_id - 1) * 8 // row_count for row in rows)
    item_rows = read_table(spark, sample_dir, "item_dim").collect()
    assert {row.item_sk for row in rows} == {item.i_item_sk for item in item_rows}
    buckets = Counter((row.quantity - 1) // 10 for row in rows)
    years = Counter(row.sold_date.year for row in rows)
    assert set(buckets) == set(range(10)) and all(
        0.05 < n / row_count < 0.15 for n in buckets.values()
    )
    assert set(years) == set(range(2019, 2023)) and all(
        0.15 < n / row_count < 0.35 for n in years.values()
    )


def test_generated_values_depend_on_seed_not_chunking_or_partitioning(spark, items):
    baseline_rows = collect_sorted_rows(
        generate.generate_sales(items, 101, 1, seed=1).drop("child")
    )
    with settings(spark, MULTI_PARTITION_CONF):
        repartitioned_df = items.repartition(3)
        chunk_rows = [
            collect_sorted_rows(
                generate.generate_sales(repartitioned_df, 101, 3, seed=1, child=child)
            )
            for child in (1, 2, 3)
        ]
    assert [{row[1] for row in rows} for rows in chunk_rows] == [{1}, {2}, {3}]
    assert_same_rows(
        [(row[0], *row[2:]) for rows in chunk_rows for row in rows], baseline_rows
    )
    assert (
        collect_sorted_rows(
            generate.generate_sales(items, 101, 1, seed=2).drop("child")
        )
        != baseline_rows
    )
    with pytest.raises(ValueError):
        generate.generate_sales(items.limit(0), 1, 1, seed=1)


def test_rerun_replaces_chunks_and_rows_round_trip(spark, items, tmp_path):
    for num_rows, num_chunks in ((500, 4), (300, 2)):
        sales_df = generate.generate_sales(items, num_rows, num_chunks, seed=1)
        generate.write_chunks(
            sales_df, generate.GENERATED_SALES, num_chunks, str(tmp_path / "chunks")
        )
    lines_df = chunks.read_chunk_folder(
        spark,
        get_current_folder(spark, str(tmp_path / "chunks")),
        [generate.GENERATED_SALES],
    )
    report_df = load.load_tables(
        lines_df, str(tmp_path / "loaded"), [generate.GENERATED_SALES]
    )
    expected = [("generated_sales_1_2.dat", 150), ("generated_sales_2_2.dat", 150)]
    assert_same_rows(report_df.select("file_name", "rows_loaded"), expected)
    assert_same_rows(
        read_current(spark, str(tmp_path / "loaded" / "generated_sales")),
        collect_sorted_rows(sales_df.drop("child")),
    )


def test_load_idempotently_writes_tables_quarantine_and_statistics(
    spark, awkward_dir, tmp_path
):
    lines_df = chunks.route_lines(
        read_table(spark, awkward_dir, "dat_lines"), CHUNK_TABLES
    )
    snapshots = []
    for _ in range(2):
        report = load.load_tables(lines_df, str(tmp_path), CHUNK_TABLES).collect()
        snapshots.append(
            {
                spec.name: collect_sorted_rows(
                    read_current(spark, f"{tmp_path}/{spec.name}")
                )
                for spec in CHUNK_TABLES
            }
        )
    assert snapshots[0] == snapshots[1]
    for table in CHUNK_TABLES:
        table_report = [row for row in report if row.table_name == table.name]
        statistics = read_current(
            spark, str(tmp_path / f"{table.name}_statistics")
        ).collect()
        assert {row.row_count for row in statistics} == {len(snapshots[0][table.name])}
        assert len(snapshots[0][table.name]) == sum(
            row.rows_loaded for row in table_report
        )
        assert sum(row.null_count for row in statistics) == sum(
            row.null_fields for row in table_report
        )

    lines_sql = f"SELECT file_name, line_no, raw FROM dat_lines JOIN ({load_plain_sql('chunk_lines')}) USING (file_name, line_no)"
    expected = (
        connect_duckdb(awkward_dir)
        .sql(f"{lines_sql} WHERE table_name IS NOT NULL AND NOT well_formed")
        .fetchall()
    )
    assert_same_rows(
        read_current(spark, str(tmp_path / "quarantine")).drop("table_name"), expected
    )
    [part_file] = Path(get_current_folder(spark, str(tmp_path / "customer"))).glob(
        "*.parquet"
    )
    keys = [
        row.c_customer_sk or 0 for row in spark.read.parquet(str(part_file)).collect()
    ]
    assert keys == sorted(keys)


def test_customer_lines_are_either_parsed_or_quarantined(spark, awkward_dir, tmp_path):
    lines_df = chunks.route_lines(
        read_table(spark, awkward_dir, "dat_lines"), CHUNK_TABLES
    )
    customers_df = load.read_table_lines(lines_df, CUSTOMER, str(tmp_path))
    assert customers_df.count() + read_current(spark, str(tmp_path)).count() == 120
    assert date(2020, 2, 29) in {
        row.c_last_review_date for row in customers_df.collect()
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = connect_duckdb(data_dir).sql(
        """SELECT grouping(channel) + grouping(month), channel, month,
                  count(*), count(DISTINCT customer_sk), count(DISTINCT item_sk)
        FROM (SELECT *, date_trunc('month', sold_date)::DATE AS month FROM channel_sales WHERE sold_date IS NOT NULL)
        GROUP BY ROLLUP (channel, month) HAVING count(*) > 0"""
    )
    expected = {row[:4]: row[4:] for row in exact_counts.fetchall()}
    actual = {
        row[:4]: row[4:]
        for row in queries.approx_distinct_counts(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    assert all(
        actual[key] == pytest.approx(expected[key], rel=0.05, abs=2) for key in expected
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_frequent_values_respect_support_threshold_and_error_bound(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sales = read_table(spark, data_dir, "channel_sales").collect()
    exact = Counter(
        (column, row[column])
        for row in sales
        for column in KEY_COLUMNS
        if row[column] is not None
    )
    estimated = {
        row[:2]: row.estimated_rows
        for row in queries.frequent_key_values(spark, data_dir).collect()
    }
    assert {key for key, count in exact.items() if count >= 0.01 * len(sales)} <= set(
        estimated
    )
    assert all(
        exact[key] >= 0.005 * len(sales) >= abs(count - exact[key])
        for key, count in estimated.items()
    )


@pytest.mark.parametrize(
    "query", [queries.approx_distinct_counts, queries.frequent_key_values]
)
def test_sketch_queries_prune_unused_columns(spark, sample_dir, query):
    plan = executed_plan(query(spark, sample_dir))
    assert "item_sk" in plan and "order_number" not in plan
