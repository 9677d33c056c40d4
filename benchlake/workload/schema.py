"""Shared constants and helpers for the retail reports.

Sales can be heavily skewed towards a single item. Reports therefore pre-aggregate by item before joining
the item dimension, and join sales to returns only on the line key, which is unique on both sides.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from benchlake.functions.numbers import sum_derived_money_columns
from benchlake.operators.joins import group_colocated_join

STORE, CATALOG, WEB = CHANNELS = ("store", "catalog", "web")

# The most selective column comes first to speed up the sort in a sort-merge join.
LINE_KEY = ("order_number", "item_sk", "channel")

# Default reference dates for the reports' date windows.
REPORT_DATE = date(2021, 11, 15)
QUARTER_START = date(2021, 10, 1)


def in_channels(*channels: str) -> Column:
    """Return a predicate that matches rows in any of the given channels."""
    return col("channel").isin(*channels)


def join_item_dim(df: DataFrame, items: DataFrame, how: str = "inner") -> DataFrame:
    """Join the item dimension on item_sk. Unmatched rows are dropped by default."""
    return df.join(items.withColumnRenamed("i_item_sk", "item_sk"), "item_sk", how)


def join_returns(
    sales: DataFrame, returns: DataFrame, *columns: str, by_item: bool = False
) -> DataFrame:
    """Left-join the given return columns onto sales; they are null for line items with no return.

    `by_item` counts the sales first and co-locates rows by item, which is worthwhile before large per-item aggregations.
    """
    projected_returns = returns.select(*LINE_KEY, *columns)
    if by_item:
        return group_colocated_join(
            sales, projected_returns, LINE_KEY, ["item_sk"], "left"
        )
    return sales.join(projected_returns, list(LINE_KEY), "left")


def outlet_subtotals(amounts: DataFrame) -> DataFrame:
    """Roll up sales, returns and profit by channel and outlet (level 0), channel (1) and grand total (2)."""
    sum_exprs = sum_derived_money_columns("sales_amt", "returns_amt", "profit")
    return (
        amounts.rollup("channel", "outlet_sk")
        .agg(expr("int(grouping(channel) + grouping(outlet_sk)) AS level"), *sum_exprs)
        .select("level", "channel", "outlet_sk", "sales_amt", "returns_amt", "profit")
    )
