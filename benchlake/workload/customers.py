"""Reports on customer purchasing behavior across sales channels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lag,
    struct,
    when,
    year,
)

from benchlake.functions.dates import in_year_range, month_start
from benchlake.functions.numbers import (
    MONEY_TYPE,
    money_ratio,
    sum_stored_money,
    sum_stored_money_columns,
    sum_derived_money,
)
from benchlake.operators.frames import union_all
from benchlake.operators.joins import hot_key_join
from benchlake.operators.ordered import top_rows
from benchlake.session import materialize
from benchlake.workload.schema import CATALOG, CHANNELS, STORE, WEB, in_channels


def _get_dated_customer_sales(sales: DataFrame, *channels: str) -> DataFrame:
    filtered_sales = sales.where(
        in_channels(*channels) & isnotnull("customer_sk") & isnotnull("sold_date")
    )
    return filtered_sales.withColumn("sold_year", year("sold_date"))


def _compute_channel_flags(
    sales: DataFrame, keys: list[str], *channels: str
) -> DataFrame:
    """Flag the channels each key appears in, using a single aggregation instead of set operations."""
    flags = (bool_or(in_channels(channel)).alias(channel) for channel in channels)
    return _get_dated_customer_sales(sales, *channels).groupBy(*keys).agg(*flags)


def compute_channel_segments(sales: DataFrame) -> DataFrame:
    """Return, for each year, the customers who bought in all three channels or only in stores."""
    return (
        _compute_channel_flags(sales, ["sold_year", "customer_sk"], *CHANNELS)
        .where("store AND catalog = web")
        .selectExpr(
            "sold_year",
            "customer_sk",
            "if(web, 'all_channels', 'store_only') AS segment",
        )
    )


def compute_store_catalog_overlap(sales: DataFrame) -> DataFrame:
    """Count the customer-item pairs per year that occur only in stores, only in the catalog, or in both."""
    return (
        _compute_channel_flags(
            sales, ["sold_year", "customer_sk", "item_sk"], STORE, CATALOG
        )
        .groupBy("sold_year")
        .agg(
            expr("count_if(NOT catalog) AS store_only"),
            expr("count_if(NOT store) AS catalog_only"),
            expr("count_if(store AND catalog) AS in_both"),
        )
    )


def find_customers_with_faster_web_growth(sales: DataFrame) -> DataFrame:
    """Return the customers and years in which web spending grew faster year over year than store spending."""

    def sum_channel_sales(channel: str) -> Column:
        in_channel = in_channels(channel)
        return when(
            bool_or(in_channel),
            sum_stored_money(when(in_channel, col("ext_sales_price"))),
        ).alias(channel)

    def compute_growth(channel: str) -> Column:
        return money_ratio(col(channel), col(f"before.{channel}")).alias(
            f"{channel}_growth"
        )

    previous_year = lag(struct("sold_year", WEB, STORE)).over(
        Window.partitionBy("customer_sk").orderBy("sold_year")
    )
    return (
        _get_dated_customer_sales(sales, WEB, STORE)
        .groupBy("customer_sk", "sold_year")
        .agg(sum_channel_sales(WEB), sum_channel_sales(STORE))
        .where("web IS NOT NULL AND store IS NOT NULL")
        .withColumn("before", previous_year)
        .where(
            "before.sold_year = sold_year - 1 AND before.web > 0 AND before.store > 0"
        )
        .where("web * before.store > store * before.web")
        .select("customer_sk", "sold_year", compute_growth(WEB), compute_growth(STORE))
    )


def find_top_spenders(
    sales: DataFrame, returns: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the top customers by spend across all channels, net of returns."""
    net_spend = (
        union_all(
            [
                sales.select("customer_sk", "ext_sales_price"),
                returns.select("customer_sk", "return_amt"),
            ]
        )
        .where("customer_sk IS NOT NULL")
        .groupBy("customer_sk")
        .agg(
            *sum_stored_money_columns(
                spent="ext_sales_price", returned_amt="return_amt"
            )
        )
        .withColumn("net", expr("spent - returned_amt").cast(MONEY_TYPE))
    )
    return top_rows(net_spend, [desc("net"), "customer_sk"], limit)


def summarise_best_customer_orders(
    sales: DataFrame,
    first_year: int = 2019,
    last_year: int = 2022,
    line_threshold: int = 4,
) -> DataFrame:
    """Aggregate the best store customers' monthly catalog and web orders of items sold frequently in stores.

    A best customer spends over twice the mean. A frequent item has over `line_threshold` lines in some month.
    """
    total_amount = sum_derived_money(expr("quantity * sales_price"))
    store_sales = sales.where(
        in_channels(STORE) & in_year_range("sold_date", first_year, last_year)
    )
    frequent_items = (
        store_sales.groupBy("item_sk", month_start("sold_date"))
        .count()
        .where(col("count") > line_threshold)
    )
    customer_spend = materialize(
        store_sales.where("customer_sk IS NOT NULL")
        .groupBy("customer_sk")
        .agg(total_amount.alias("spend"))
    )
    overall_totals = customer_spend.agg(
        struct(F.sum("spend").alias("spend"), count("*").alias("customers"))
    ).scalar()
    best_customers = customer_spend.withColumn("everyone", overall_totals).where(
        "spend * everyone.customers > 2 * everyone.spend"
    )
    catalog_web_sales = _get_dated_customer_sales(sales, CATALOG, WEB)
    return (
        hot_key_join(
            catalog_web_sales,
            frequent_items.select("item_sk").distinct(),
            ["item_sk"],
            ["order_number"],
            "left_semi",
        )
        .groupBy("customer_sk", month_start("sold_date").alias("month"))
        .agg(count("*").alias("lines"), total_amount.alias("sales_amt"))
        .join(best_customers, "customer_sk", "left_semi")
    )


def find_large_tickets(
    sales: DataFrame, min_lines: int = 15, max_lines: int = 20
) -> DataFrame:
    """Return store tickets with `min_lines` to `max_lines` lines, along with each customer's count of such tickets."""
    tickets = materialize(
        sales.where(in_channels(STORE) & isnotnull("customer_sk"))
        .groupBy("order_number", "customer_sk")
        .agg(
            count("*").alias("lines"),
            sum_stored_money("ext_sales_price").alias("sales_amt"),
        )
        .where(col("lines").between(min_lines, max_lines))
    )
    ticket_counts = tickets.groupBy("customer_sk").agg(
        count("*").alias("customer_tickets")
    )
    return hot_key_join(
        tickets, ticket_counts, ["customer_sk"], spread_by=["order_number"]
    )
