"""Benchmark query entry points. Each loads tables from a data directory and builds a report with default parameters."""

from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from benchlake.sources.tables import read_table, read_tables
from benchlake.workload import (
    customers,
    hierarchies,
    periods,
    products,
    returns,
    stock,
    wholesale,
)
from benchlake.workload.schema import CHANNELS


def bound_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute date-window totals for every combination of start month (2019 to 2022), window length and channel."""
    start_dates = [
        date(year, month, 1) for year in range(2019, 2023) for month in range(1, 13)
    ]
    windows = product(start_dates, (14, 30, 60, 90), CHANNELS)
    return periods.date_window_totals(
        read_table(spark, data_dir, "channel_sales"), windows
    )


def weekday_sales_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare web and catalog sales per weekday with the same weekday 53 weeks later."""
    return periods.weekday_sales_ratios(read_table(spark, data_dir, "channel_sales"))


def cumulative_web_vs_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which an item's cumulative web sales exceed its cumulative store sales."""
    return periods.cumulative_web_exceeds_store(
        read_table(spark, data_dir, "channel_sales")
    )


def monthly_brand_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's outlier sales months alongside the previous and next months."""
    return periods.outlier_brand_months(
        *read_tables(spark, data_dir, "channel_sales", "item_dim")
    )


def shipping_delay_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket catalog and web line items by shipping delay, per warehouse and outlet."""
    return periods.shipping_delays(read_table(spark, data_dir, "channel_sales"))


def item_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's share of its class's revenue per channel over 30 days."""
    return products.revenue_shares(
        *read_tables(spark, data_dir, "channel_sales", "item_dim")
    )


def cross_channel_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product groups with above-average sales in a month, among those sold in all three channels."""
    return products.above_average_cross_channel_groups(
        *read_tables(spark, data_dir, "channel_sales", "item_dim")
    )


def excess_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discounts well above the item's typical discount over 90 days, per manufacturer."""
    return products.excess_discounts(
        *read_tables(spark, data_dir, "channel_sales", "item_dim")
    )


def gross_margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up store gross margin by category and class into a sorted 100-row report with subtotals."""
    return hierarchies.compute_margin_rollup(
        *read_tables(spark, data_dir, "channel_sales", "item_dim")
    )


def top_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top 100 groups by sales across all levels of the product and time hierarchy."""
    return hierarchies.find_top_hierarchy_groups(
        *read_tables(spark, data_dir, "channel_sales", "item_dim")
    )


def best_worst_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most and 10 least profitable store items."""
    return products.best_and_worst_items(
        *read_tables(spark, data_dir, "channel_sales", "item_dim")
    )


def quantity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate store sales into five quantity buckets."""
    return products.quantity_bands(read_table(spark, data_dir, "channel_sales"))


def channel_sales_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate 14 days of sales, returns and profit by channel and outlet, with subtotals."""
    return returns.sales_and_returns(
        *read_tables(spark, data_dir, "channel_sales", "channel_returns")
    )


def promoted_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate 30 days of promotional sales of higher-priced items, net of returns, with subtotals."""
    return returns.promoted_net_sales(
        *read_tables(spark, data_dir, "channel_sales", "channel_returns", "item_dim")
    )


def net_sales_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog sales net of refunds for the 30 days before and after a date."""
    return returns.net_sales_around_date(
        *read_tables(spark, data_dir, "channel_sales", "channel_returns", "item_dim")
    )


def split_order_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise multi-warehouse orders shipped in a 60-day window, by return status."""
    return returns.split_orders(
        *read_tables(spark, data_dir, "channel_sales", "channel_returns")
    )


def return_ratio_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each channel's top 10 items by return ratio, measured by quantity or by amount."""
    return returns.most_returned_items(
        *read_tables(spark, data_dir, "channel_sales", "channel_returns")
    )


def return_then_rebuy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that customers buy in a store, return, and repurchase by catalog."""
    return returns.repurchased_items(
        *read_tables(spark, data_dir, "channel_sales", "channel_returns", "item_dim")
    )


def customer_channel_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the all-channel and store-only customer segments per year."""
    return customers.compute_channel_segments(
        read_table(spark, data_dir, "channel_sales")
    )


def channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer-item pairs with store purchases, catalog purchases or both, per year."""
    return customers.compute_store_catalog_overlap(
        read_table(spark, data_dir, "channel_sales")
    )


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose web spending grew faster than their store spending."""
    return customers.find_customers_with_faster_web_growth(
        read_table(spark, data_dir, "channel_sales")
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 100 customers by spending, net of returns."""
    return customers.find_top_spenders(
        *read_tables(spark, data_dir, "channel_sales", "channel_returns")
    )


def best_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise top store customers' monthly orders of items frequently sold in stores."""
    return customers.summarise_best_customer_orders(
        read_table(spark, data_dir, "channel_sales")
    )


def large_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store tickets with 15 to 20 line items, along with their customers."""
    return customers.find_large_tickets(read_table(spark, data_dir, "channel_sales"))


def inventory_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose inventory in a warehouse was similar before and after a date."""
    return stock.stable_inventory(
        *read_tables(spark, data_dir, "inventory", "item_dim")
    )


def stocked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products in a price range with moderate inventory, per channel that sells them."""
    return stock.stocked_products(
        *read_tables(spark, data_dir, "item_dim", "inventory", "channel_sales")
    )


def inventory_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with high inventory variation in a warehouse for two consecutive months."""
    return stock.volatile_inventory(read_table(spark, data_dir, "inventory"))


def stock_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed catalog line items whose quantity exceeded a warehouse's inventory that week."""
    return stock.stock_shortfalls(
        *read_tables(spark, data_dir, "channel_sales", "inventory")
    )


def high_return_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wholesale customers whose total returns are well above their nation's average."""
    return wholesale.high_return_customers(
        *read_tables(spark, data_dir, "lineitem", "orders", "customer")
    )


def top_nations_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five supplier nations by revenue, with regional subtotals and ranks."""
    return wholesale.top_nations(
        *read_tables(spark, data_dir, "lineitem", "supplier", "nation", "region")
    )


def star_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate discounted revenue by customer region, market segment and order year."""
    return wholesale.revenue_by_region(
        *read_tables(
            spark, data_dir, "lineitem", "orders", "customer", "nation", "region"
        )
    )


def part_label_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue from three sales categories by labels derived from the part's string columns."""
    return wholesale.revenue_by_part_label(
        *read_tables(spark, data_dir, "lineitem", "part")
    )
