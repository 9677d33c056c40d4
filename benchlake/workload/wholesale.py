"""Reports on the wholesale schema: line items and their parts, suppliers and customers.

Amounts are pre-aggregated by the join key before each join, which reduces a hot key to a single row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, lit, rank, year

from benchlake.functions.numbers import sum_or_zero, sum_columns, nan_to_null
from benchlake.operators.joins import with_group_totals
from benchlake.session import materialize


def _filter_valid_prices(lineitem: DataFrame) -> DataFrame:
    return lineitem.where("l_extendedprice IS NOT NULL AND NOT isnan(l_extendedprice)")


def high_return_customers(
    lineitem: DataFrame, orders: DataFrame, customer: DataFrame, factor: float = 1.2
) -> DataFrame:
    """Find customers whose total returns exceed `factor` times the mean for customers with returns in their nation."""
    returns_sum = F.sum("total_return").alias("total_return")
    customer_returns = materialize(
        _filter_valid_prices(lineitem.where("l_returnflag = 'R'"))
        .groupBy("l_orderkey")
        .agg(F.sum("l_extendedprice").alias("total_return"))
        .join(orders, expr("l_orderkey = o_orderkey"))
        .groupBy("o_custkey")
        .agg(returns_sum)
        .join(customer.where("c_nationkey IS NOT NULL"), expr("o_custkey = c_custkey"))
        .select("c_custkey", "c_name", "c_nationkey", "total_return")
    )
    with_nation_mean = with_group_totals(
        customer_returns,
        ["c_nationkey"],
        ["c_custkey"],
        nation_mean=avg("total_return"),
    )
    return with_nation_mean.where(col("total_return") > factor * col("nation_mean"))


def top_nations(
    lineitem: DataFrame,
    supplier: DataFrame,
    nation: DataFrame,
    region: DataFrame,
    top: int = 5,
) -> DataFrame:
    """Return a ranked revenue rollup of the top supplier nations (level 0), their regions (1) and their total (2).

    Window partition sizes are bounded by the size of the nation table.
    """
    revenue_sum = F.sum("revenue").alias("revenue")
    parent_window = Window.partitionBy(
        "level", expr("if(level = 0, r_name, NULL)")
    ).orderBy(desc("revenue"))
    return (
        _filter_valid_prices(lineitem)
        .groupBy("l_suppkey")
        .agg(F.sum("l_extendedprice").alias("revenue"))
        .join(supplier, expr("l_suppkey = s_suppkey"))
        .groupBy("s_nationkey")
        .agg(revenue_sum)
        .join(nation, expr("s_nationkey = n_nationkey"))
        .withColumn("rank", rank().over(Window.orderBy(desc("revenue"))))
        .where(col("rank") <= top)
        .join(region, expr("n_regionkey = r_regionkey"), "left")
        .rollup("r_name", "n_name")
        .agg(expr("int(grouping(r_name) + grouping(n_name)) AS level"), revenue_sum)
        .select(
            "level",
            "r_name",
            "n_name",
            "revenue",
            rank().over(parent_window).alias("rank_in_parent"),
        )
    )


def revenue_by_region(
    lineitem: DataFrame,
    orders: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
    region: DataFrame,
) -> DataFrame:
    """Compute line count, order count and discounted revenue by customer region, market segment and order year."""
    discounted_price = nan_to_null(expr("l_extendedprice * (1 - l_discount)"))
    sum_exprs = sum_columns("lines", "order_count", "revenue")
    return (
        lineitem.groupBy("l_orderkey")
        .agg(
            count("*").alias("lines"),
            lit(1).alias("order_count"),
            sum_or_zero(discounted_price).alias("revenue"),
        )
        .join(orders, expr("l_orderkey = o_orderkey"))
        .groupBy("o_custkey", year("o_orderdate").alias("order_year"))
        .agg(*sum_exprs)
        .join(customer, expr("o_custkey = c_custkey"))
        .groupBy("c_nationkey", "c_mktsegment", "order_year")
        .agg(*sum_exprs)
        .join(nation, expr("c_nationkey = n_nationkey"))
        .join(region, expr("n_regionkey = r_regionkey"))
        .groupBy("r_name", "c_mktsegment", "order_year")
        .agg(*sum_exprs)
    )


def revenue_by_part_label(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Aggregate revenue from three sales categories by part name prefix and brand/type label.

    The categories are bulk sales of small PROMO parts, discounted sales of the largest parts of type SMALL,
    and all sales of lower-priced ECONOMY and LARGE parts.
    """
    part_totals = lineitem.groupBy(
        "l_partkey",
        (nan_to_null(col("l_quantity")) > 30).alias("bulk"),
        (nan_to_null(col("l_discount")) > 0.05).alias("discounted"),
    ).agg(
        count("*").alias("lines"),
        sum_or_zero(nan_to_null(col("l_extendedprice"))).alias("revenue"),
    )
    return (
        part_totals.join(part, expr("l_partkey = p_partkey"))
        .where("""p_type = 'PROMO' AND p_size BETWEEN 1 AND 10 AND bulk
            OR p_type = 'SMALL' AND p_size > 40 AND discounted
            OR p_type IN ('ECONOMY', 'LARGE') AND p_retailprice BETWEEN 900 AND 930""")
        .groupBy(
            expr("upper(left(p_name, 3)) AS name_start"),
            expr("p_brand || '/' || p_type AS label"),
        )
        .agg(*sum_columns("lines", "revenue"))
    )
