"""Reports on the weekly inventory snapshots."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lead,
    lit,
    struct,
    trunc,
    when,
)

from benchlake.functions.dates import in_date_window, month_start
from benchlake.functions.numbers import sum_or_zero, sum_columns
from benchlake.operators.joins import hot_key_join
from benchlake.workload.schema import (
    CATALOG,
    QUARTER_START,
    REPORT_DATE,
    STORE,
    in_channels,
    join_item_dim,
)


def stable_inventory(
    inventory: DataFrame, items: DataFrame, day: date = REPORT_DATE, days: int = 30
) -> DataFrame:
    """Find products whose inventory in a warehouse on or after `day` is between 2/3 and 3/2 of the prior period's."""
    periods = {"inv_before": col("inv_date") < day, "inv_after": col("inv_date") >= day}
    item_totals = (
        inventory.where(in_date_window("inv_date", day, days, days))
        .groupBy("warehouse_sk", "item_sk")
        .agg(
            *(
                sum_or_zero(when(in_period, col("quantity_on_hand"))).alias(name)
                for name, in_period in periods.items()
            )
        )
    )
    # Inventory has one row per item, warehouse and date, so a hot item still has many rows after aggregation.
    products = items.selectExpr("i_item_sk AS item_sk", "i_item_id")
    return (
        hot_key_join(item_totals, products, ["item_sk"], spread_by=["warehouse_sk"])
        .groupBy("warehouse_sk", "i_item_id")
        .agg(*sum_columns(*periods))
        .where(
            "inv_before > 0 AND 3 * inv_after >= 2 * inv_before AND 2 * inv_after <= 3 * inv_before"
        )
        .withColumn("ratio", expr("inv_after / inv_before"))
    )


def stocked_products(
    items: DataFrame,
    inventory: DataFrame,
    sales: DataFrame,
    start: date = QUARTER_START,
    days: int = 60,
    price_range: tuple[Decimal, Decimal] = (Decimal("20.00"), Decimal("50.00")),
    quantity_range: tuple[int, int] = (100, 500),
) -> DataFrame:
    """Find store and catalog products in `price_range` with inventory in `quantity_range` during a date window."""
    snapshots = inventory.where(
        in_date_window("inv_date", start, days)
        & col("quantity_on_hand").between(*quantity_range)
    )
    sold_items = (
        sales.where(in_channels(STORE, CATALOG)).select("channel", "item_sk").distinct()
    )
    return (
        join_item_dim(
            sold_items,
            items.where(col("i_current_price").between(*map(lit, price_range))),
        )
        .join(snapshots.select("item_sk").distinct(), "item_sk")
        .select("channel", "i_item_id", "i_item_desc", "i_current_price")
        .distinct()
    )


def volatile_inventory(inventory: DataFrame) -> DataFrame:
    """Find items whose inventory in a warehouse has a coefficient of variation above 1 for two consecutive months.

    The filter uses integer-valued sums, so rounding cannot admit a standard deviation exactly equal to the mean.
    """
    inventory_keys = ("warehouse_sk", "item_sk")
    next_stats = lead(struct("month", "mean_qty", "variation")).over(
        Window.partitionBy(*inventory_keys).orderBy("month")
    )
    return (
        inventory.selectExpr(
            *inventory_keys, "inv_date", "double(quantity_on_hand) AS qty"
        )
        .groupBy(*inventory_keys, month_start("inv_date").alias("month"))
        .agg(
            expr("count(qty) AS n"),
            expr("sum(qty) AS total"),
            expr("sum(qty * qty) AS squares"),
        )
        .withColumn("spread", expr("n * (n * squares - total * total)"))
        .where("n >= 2 AND total > 0 AND spread > (n - 1) * total * total")
        .selectExpr(
            *inventory_keys,
            "month",
            "total / n AS mean_qty",
            "sqrt(spread / (n - 1)) / total AS variation"
        )
        .withColumn("next", next_stats)
        .where("next.month = add_months(month, 1)")
        .selectExpr(
            "* EXCEPT (next)",
            "next.mean_qty AS next_mean_qty",
            "next.variation AS next_variation",
        )
    )


def stock_shortfalls(
    sales: DataFrame, inventory: DataFrame, delay_threshold_days: int = 5
) -> DataFrame:
    """Count delayed catalog line items whose quantity exceeded the quantity on hand, per item, warehouse and week."""
    weekly_demand = (
        sales.where(
            in_channels(CATALOG)
            & (datediff("ship_date", "sold_date") > delay_threshold_days)
        )
        .groupBy("item_sk", trunc("sold_date", "week").alias("week_start"), "quantity")
        .agg(
            count("promo_sk").alias("promo"),
            count_if(isnull("promo_sk")).alias("no_promo"),
        )
    )
    snapshots = inventory.withColumn("week_start", trunc("inv_date", "week"))
    return (
        weekly_demand.join(snapshots, ["item_sk", "week_start"])
        .where("quantity_on_hand < quantity")
        .groupBy("item_sk", "warehouse_sk", "week_start")
        .agg(*sum_columns("promo", "no_promo"))
    )
