"""Tests that workload optimisations preserve results, and that scans push down filters and prune columns."""

from datetime import date
from decimal import Decimal

import pytest

from benchlake.operators.ordered import with_descending_rank
from benchlake.session import materialize
from benchlake.sources.tables import read_tables
from benchlake.workload import hierarchies, queries, returns
from tests.support import (
    MULTI_PARTITION_CONF,
    assert_same_rows,
    executed_plan,
    collect_sorted_rows,
    settings,
    write_tables,
)


def test_top_groups_include_best_month_of_product_with_zero_total(spark, tmp_path):
    sales = [(1, 2020, "90"), (1, 2021, "-90"), (2, 2020, "5")]
    defaults = {"channel": "store", "quantity": 1}
    tables = {
        "item_dim": [{"i_item_sk": key, "i_item_id": f"P{key}"} for key in (1, 2)],
        "channel_sales": [
            defaults
            | {
                "order_number": year,
                "item_sk": item,
                "sold_date": date(year, 1, 1),
                "sales_price": Decimal(price),
            }
            for item, year, price in sales
        ],
    }
    sales_df, items_df = read_tables(
        spark, write_tables(tmp_path, tables), "channel_sales", "item_dim"
    )
    top_df = hierarchies.find_top_hierarchy_groups(sales_df, items_df, top=2).select(
        "depth", "i_item_id", "rank_in_category"
    )
    assert_same_rows(top_df, [(5, "P1", 1), (6, "P1", 1), (7, "P1", 1)])


@pytest.mark.parametrize("top", [1, 7])
def test_pruning_low_revenue_products_preserves_ranks(spark, awkward_dir, top):
    sales_df, items_df = read_tables(spark, awkward_dir, "channel_sales", "item_dim")
    all_groups_df = hierarchies.find_top_hierarchy_groups(sales_df, items_df, top=10**9)
    expected = collect_sorted_rows(all_groups_df.where(f"rank_in_category <= {top}"))
    assert_same_rows(
        hierarchies.find_top_hierarchy_groups(sales_df, items_df, top), expected
    )


def write_sales_and_returns(output_dir, sales, return_rows):
    """Write the sales and returns tables from (channel, item_sk, order_number, quantity, amount) tuples."""

    def to_records(rows, *columns):
        return [
            dict(
                zip(("channel", "item_sk", "order_number", *columns), row, strict=True)
            )
            for row in rows
        ]

    tables = {
        "channel_sales": to_records(sales, "quantity", "ext_sales_price"),
        "channel_returns": to_records(return_rows, "return_quantity", "return_amt"),
    }
    return write_tables(output_dir, tables)


@pytest.mark.parametrize("layout", [{}, MULTI_PARTITION_CONF])
def test_return_ratios_handle_null_keys_and_duplicates(spark, tmp_path, layout):
    orders = {
        ("web", 1): [0, 1, 2, 3],
        ("web", 2): [0, 0, 1, 2, None],
        ("web", 3): [0, 1, 2, 3],
        ("web", None): range(5),
        (None, 1): range(5),
    }
    sales = [
        (*key, order, 2, 10) for key, numbers in orders.items() for order in numbers
    ] + [("web", 3, 4, None, 10)]
    sales += [("web", item, 0, 2, 10) for item in range(100, 5100)]
    # A duplicate return fans out its sales row in the join, giving item 1 a fifth row. Null join keys never match.
    return_rows = [("web", 1, 0, 1, 5)] * 2 + [
        ("web", 2, 0, 2, None),
        ("web", 2, None, 2, 10),
        ("web", 2, 9, 2, 10),
    ]
    return_rows += [("web", 3, 0, 2, 10), ("web", None, 0, 2, 10), (None, 1, 0, 2, 10)]
    expected = [
        ("web", 1, 0.2, 0.2, 2, 1),
        ("web", 2, 0.4, 0.0, 1, 2),
        ("web", None, 0.0, 0.0, 3, 2),
        (None, 1, 0.0, 0.0, 1, 1),
    ]
    with settings(spark, layout):
        assert_same_rows(
            queries.return_ratio_ranks(
                spark, write_sales_and_returns(tmp_path, sales, return_rows)
            ),
            expected,
        )


def test_return_ratios_avoid_shuffle_by_order_when_item_cardinality_is_high(
    spark, tmp_path, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(returns, "materialize", materialize_spy)
    sales = [("web", item, order, 2, 10) for item in range(5000) for order in range(2)]
    with settings(spark, MULTI_PARTITION_CONF):
        queries.return_ratio_ranks(
            spark, write_sales_and_returns(tmp_path, sales, sales[::10])
        )
    assert (
        "SortMergeJoin" in plans[0] and "hashpartitioning(order_number" not in plans[0]
    )


def test_ranking_prunes_ratios_below_lowest_tied_top_item(spark, tmp_path, monkeypatch):
    ranked_item_keys = []

    def rank_spy(df, *args, **kwargs):
        ranked_item_keys.extend(row.item_sk for row in df.collect())
        return with_descending_rank(df, *args, **kwargs)

    monkeypatch.setattr(returns, "with_descending_rank", rank_spy)
    # item_sk -> (return quantity, return amount). Items 1-3 tie on quantity; item 4 outranks two of them on amount.
    item_returns = {
        1: (9, 90),
        2: (9, 70),
        3: (9, 50),
        4: (5, 80),
        5: (4, 40),
        6: (0, 0),
    }
    sales = [
        ("web", item, order, 10, 100) for item in item_returns for order in range(5)
    ]
    data_dir = write_sales_and_returns(
        tmp_path,
        sales,
        [("web", item, 0, *totals) for item, totals in item_returns.items()],
    )
    result_df = returns.most_returned_items(
        *read_tables(spark, data_dir, "channel_sales", "channel_returns"), top=1
    )
    assert_same_rows(
        result_df.select("item_sk", "return_rank", "currency_rank"),
        [(1, 1, 1), (2, 1, 3), (3, 1, 4)],
    )
    assert set(ranked_item_keys) == {1, 2, 3, 4}


@pytest.mark.parametrize("top", [0, 1, 3])
def test_pruning_low_return_ratios_preserves_ranks(spark, awkward_dir, top):
    tables = read_tables(spark, awkward_dir, "channel_sales", "channel_returns")
    all_items_df = returns.most_returned_items(*tables, top=10**9)
    expected = collect_sorted_rows(
        all_items_df.where(f"least(return_rank, currency_rank) <= {top}")
    )
    assert_same_rows(returns.most_returned_items(*tables, top), expected)


@pytest.mark.parametrize(
    ("query", "pushed", "unread"),
    [
        (
            queries.item_revenue_share,
            "GreaterThanOrEqual(sold_date,2021-11-15)",
            "customer_sk",
        ),
        (
            queries.channel_sales_returns,
            "LessThanOrEqual(returned_date,2021-11-29)",
            "list_price",
        ),
        (
            queries.inventory_before_after,
            "GreaterThanOrEqual(inv_date,2021-10-16)",
            "i_item_desc",
        ),
        (queries.gross_margin_rollup, "EqualTo(channel,store)", "sold_date"),
        (queries.stocked_items, "LessThanOrEqual(i_current_price,50.00)", "net_profit"),
    ],
)
def test_scans_push_down_filters_and_prune_unused_columns(
    spark, sample_dir, query, pushed, unread
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = executed_plan(query(spark, sample_dir))
    assert pushed in plan and unread not in plan
