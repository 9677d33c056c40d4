"""Reports on product sales and margins."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    struct,
    when,
)

from benchlake.functions.dates import in_date_window, in_year_range, month_start
from benchlake.functions.numbers import (
    exceeds,
    money_ratio,
    sum_stored_money,
    sum_stored_money_columns,
    sum_derived_money,
    sum_derived_money_columns,
    sum_or_zero,
    sum_columns,
)
from benchlake.operators.joins import hot_key_join, with_group_totals
from benchlake.operators.ordered import top_rows
from benchlake.session import materialize
from benchlake.workload.schema import (
    CATALOG,
    CHANNELS,
    LINE_KEY,
    QUARTER_START,
    REPORT_DATE,
    STORE,
    WEB,
    in_channels,
    join_item_dim,
)


def revenue_shares(
    sales: DataFrame,
    items: DataFrame,
    start: date = REPORT_DATE,
    days: int = 30,
    categories: Sequence[str] = ("Garden", "Kitchen", "Audio"),
) -> DataFrame:
    """Compute each product's revenue per channel in a date window and its percentage of class revenue."""
    product_columns = (
        "i_item_id",
        "i_item_desc",
        "i_category",
        "i_class",
        "i_current_price",
    )
    item_revenue = (
        sales.where(in_date_window("sold_date", start, days))
        .groupBy("channel", "item_sk")
        .agg(sum_stored_money("ext_sales_price").alias("revenue"))
    )
    product_revenue = (
        join_item_dim(item_revenue, items.where(col("i_category").isin(*categories)))
        .groupBy("channel", *product_columns)
        .agg(sum_derived_money("revenue").alias("revenue"))
    )
    return with_group_totals(
        product_revenue,
        ["channel", "i_class"],
        ["i_item_id"],
        class_revenue=F.sum("revenue"),
    ).select(
        "channel",
        *product_columns,
        "revenue",
        (100 * money_ratio(col("revenue"), col("class_revenue"))).alias("share_pct"),
    )


def above_average_cross_channel_groups(
    sales: DataFrame,
    items: DataFrame,
    first_year: int = 2020,
    last_year: int = 2022,
    month: date = date(2022, 11, 1),
) -> DataFrame:
    """Return product groups sold in all channels whose sales in `month` exceed the average line amount."""
    group_columns = ("i_brand", "i_class", "i_category")
    line_amount = expr("quantity * list_price")
    in_month = month_start("sold_date") == month
    item_totals = materialize(
        sales.where(in_year_range("sold_date", first_year, last_year))
        .groupBy("channel", "item_sk")
        .agg(
            sum_derived_money(line_amount).alias("value"),
            count(line_amount).alias("valued"),
            sum_derived_money(when(in_month, line_amount)).alias("sales_amt"),
            count_if(in_month).alias("lines"),
            count(when(in_month, line_amount)).alias("valued_in_month"),
        )
    )
    overall_totals = item_totals.agg(
        struct(F.sum("value").alias("value"), F.sum("valued").alias("lines"))
    ).scalar()
    channel_count = count_if(in_channels(*CHANNELS)).over(
        Window.partitionBy(*group_columns)
    )
    return (
        join_item_dim(item_totals, items.dropna(subset=list(group_columns)))
        .groupBy("channel", *group_columns)
        .agg(
            *sum_derived_money_columns("sales_amt"),
            *sum_columns("lines", "valued_in_month"),
        )
        .withColumns({"channels": channel_count, "bar": overall_totals})
        .where(
            f"channels = {len(CHANNELS)} AND valued_in_month > 0 AND sales_amt * bar.lines > bar.value"
        )
        .select("channel", *group_columns, "sales_amt", "lines")
    )


def excess_discounts(
    sales: DataFrame,
    items: DataFrame,
    start: date = QUARTER_START,
    days: int = 90,
    factor: float = 1.3,
) -> DataFrame:
    """Aggregate catalog and web discounts above `factor` times the item's mean, by channel and manufacturer."""
    discounts = sales.where(
        in_channels(CATALOG, WEB) & in_date_window("sold_date", start, days)
    ).selectExpr(*LINE_KEY, "ext_discount_amt AS discount")
    discount_stats = discounts.groupBy("channel", "item_sk").agg(
        *sum_stored_money_columns(total="discount"), count("discount").alias("count")
    )
    excess_per_item = (
        hot_key_join(
            discounts,
            discount_stats,
            ["channel", "item_sk"],
            spread_by=["order_number"],
        )
        .where(exceeds(col("discount") * col("count"), factor, col("total")))
        .groupBy("channel", "item_sk")
        .agg(
            count("*").alias("lines"), *sum_stored_money_columns(excess_amt="discount")
        )
    )
    return (
        join_item_dim(excess_per_item, items)
        .groupBy("channel", "i_manufact_id")
        .agg(*sum_columns("lines"), *sum_derived_money_columns("excess_amt"))
    )


def best_and_worst_items(
    sales: DataFrame, items: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the store items with the highest and lowest mean profit per line, paired by rank."""
    mean_profits = (
        sales.where(in_channels(STORE) & isnotnull("net_profit"))
        .groupBy("item_sk")
        .agg(money_ratio(sum_stored_money("net_profit"), count("*")).alias("profit"))
    )
    item_profits = join_item_dim(mean_profits, items).select(
        "item_sk", "i_item_id", "profit"
    )
    best, worst = (
        top_rows(item_profits, [direction("profit"), "item_sk"], limit).toDF(
            "position", f"{prefix}_item_sk", f"{prefix}_item_id", f"{prefix}_profit"
        )
        for prefix, direction in (("best", desc), ("worst", asc))
    )
    return best.join(worst, "position").orderBy("position")


def quantity_bands(
    sales: DataFrame, num_buckets: int = 5, bucket_width: int = 20
) -> DataFrame:
    """Compute list price statistics for store sales by quantity bucket.

    Buckets with an above-average line count also report the mean discount; the others report the mean profit.
    """
    metric_by_column = {
        "list_price": "price",
        "ext_discount_amt": "discount",
        "net_profit": "profit",
    }
    price_totals = (
        sales.where(
            in_channels(STORE) & col("quantity").between(1, num_buckets * bucket_width)
        )
        .groupBy(
            expr(f"int((quantity - 1) div {bucket_width:d} + 1) AS bucket"),
            "list_price",
        )
        .agg(
            count("*").alias("lines"),
            *(
                sum_stored_money(column).alias(f"{name}_sum")
                for column, name in metric_by_column.items()
            ),
            *(
                count(column).alias(f"{name}_count")
                for column, name in metric_by_column.items()
            ),
        )
    )
    all_buckets = sales.sparkSession.range(1, num_buckets + 1, 1, 1).selectExpr(
        "int(id) AS bucket"
    )
    mean_exprs = (
        money_ratio(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
        for name in metric_by_column.values()
    )
    return (
        price_totals.unionByName(all_buckets, allowMissingColumns=True)
        .groupBy("bucket")
        .agg(
            sum_or_zero("lines").alias("lines"),
            sum_or_zero("price_count").alias("priced"),
            count("list_price").alias("distinct_prices"),
            *mean_exprs,
        )
        .withColumn("busy", expr(f"lines * {num_buckets:d} > sum(lines) OVER ()"))
        .selectExpr(
            "bucket",
            "lines",
            "priced",
            "distinct_prices",
            "price AS mean_list_price",
            "if(busy, 'discount', 'profit') AS measure",
            "if(busy, discount, profit) AS measure_mean",
        )
    )
