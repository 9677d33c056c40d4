"""Statistics and lookups on the sales table."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    year,
)

from benchlake.functions.dates import month_start
from benchlake.functions.numbers import sum_stored_money, sum_or_zero
from benchlake.operators.statistics import sketch_shard

KEY_COLUMNS = ("item_sk", "customer_sk", "outlet_sk", "warehouse_sk", "promo_sk")

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_distinct_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct customers and items per channel and month (level 0), per channel (1) and overall (2).

    Totals merge the monthly HyperLogLog sketches, so the input is scanned once and only sketches are shuffled.
    """
    key_by_metric = {"customers": "customer_sk", "distinct_items": "item_sk"}
    sketches = (
        hll_sketch_agg(key, SKETCH_BITS).alias(name)
        for name, key in key_by_metric.items()
    )
    return (
        sales.where("sold_date IS NOT NULL")
        .groupBy("channel", month_start("sold_date").alias("month"), sketch_shard())
        .agg(count("*").alias("lines"), *sketches)
        .rollup("channel", "month")
        .agg(
            expr("int(grouping(channel) + grouping(month)) AS level"),
            F.sum("lines").alias("lines"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in key_by_metric
            ),
        )
        .select("level", "channel", "month", "lines", *key_by_metric)
    )


def compute_price_band_totals(
    sales: DataFrame, min_price: Decimal, max_price: Decimal
) -> DataFrame:
    """Aggregate line count, quantity and profit by channel and year for sales in the inclusive price range."""
    price_type = sales.schema["sales_price"].dataType
    return (
        sales.where(
            col("sales_price").between(
                lit(min_price).cast(price_type), lit(max_price).cast(price_type)
            )
        )
        .groupBy("channel", year("sold_date").alias("sold_year"))
        .agg(
            count("*").alias("lines"),
            sum_or_zero("quantity").alias("quantity"),
            sum_stored_money("net_profit").alias("net_profit"),
        )
    )
