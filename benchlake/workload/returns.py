"""Reports that compare returns with sales."""

from collections.abc import Collection
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    desc,
    inline,
    isnotnull,
    least,
    lit,
    when,
)

from benchlake.functions.dates import in_date_window
from benchlake.functions.json_text import build_struct
from benchlake.functions.numbers import (
    money_ratio,
    sum_stored_money,
    sum_derived_money_columns,
    ratio,
    sum_or_zero,
    sum_columns,
)
from benchlake.operators.frames import union_all
from benchlake.operators.joins import salted_join
from benchlake.operators.ordered import with_descending_rank
from benchlake.session import materialize, release, stage
from benchlake.workload.schema import (
    CATALOG,
    LINE_KEY,
    QUARTER_START,
    REPORT_DATE,
    STORE,
    WEB,
    in_channels,
    outlet_subtotals,
    join_item_dim,
    join_returns,
)


def _aggregate_by_outlet(rows: DataFrame, *extra_keys: str) -> DataFrame:
    return rows.groupBy("channel", "outlet_sk", *extra_keys).agg(
        sum_stored_money("ext_sales_price").alias("sales_amt"),
        sum_stored_money("return_amt").alias("returns_amt"),
        (sum_stored_money("net_profit") - sum_stored_money("net_loss")).alias("profit"),
    )


def sales_and_returns(
    sales: DataFrame, returns: DataFrame, start: date = REPORT_DATE, days: int = 14
) -> DataFrame:
    """Roll up sales and returns by outlet over a date window. Web returns are attributed to the sale's outlet."""
    period_sales = sales.where(in_date_window("sold_date", start, days))
    period_returns = returns.where(in_date_window("returned_date", start, days))
    web_outlets = sales.where(in_channels(WEB)).select(*LINE_KEY, "outlet_sk")
    web_returns = period_returns.drop("outlet_sk").join(web_outlets, list(LINE_KEY))
    line_items = union_all(
        [period_sales, period_returns.where(~in_channels(WEB)), web_returns]
    )
    return outlet_subtotals(
        _aggregate_by_outlet(line_items.where("outlet_sk IS NOT NULL"))
    )


def promoted_net_sales(
    sales: DataFrame,
    returns: DataFrame,
    items: DataFrame,
    start: date = REPORT_DATE,
    days: int = 30,
    price_threshold: Decimal = Decimal(50),
) -> DataFrame:
    """Roll up a date window's promotional sales of items above `price_threshold` by outlet, net of their returns."""
    promo_sales = sales.where(
        in_date_window("sold_date", start, days)
        & isnotnull("promo_sk")
        & isnotnull("outlet_sk")
    )
    item_totals = _aggregate_by_outlet(
        join_returns(promo_sales, returns, "return_amt", "net_loss"), "item_sk"
    )
    high_price_items = items.where(col("i_current_price") > lit(price_threshold))
    return outlet_subtotals(join_item_dim(item_totals, high_price_items, "left_semi"))


def net_sales_around_date(
    sales: DataFrame,
    returns: DataFrame,
    items: DataFrame,
    day: date = REPORT_DATE,
    days: int = 30,
) -> DataFrame:
    """Compute catalog sales net of refunds per warehouse and product, before `day` and on or after it."""

    def sum_net_sales(in_period: Column) -> Column:
        return sum_stored_money(
            when(in_period, col("ext_sales_price"))
        ) - sum_stored_money(when(in_period, col("refunded_cash")))

    catalog_sales = sales.where(
        in_channels(CATALOG)
        & in_date_window("sold_date", day, days, days)
        & isnotnull("warehouse_sk")
    )
    item_totals = (
        join_returns(catalog_sales, returns, "refunded_cash")
        .groupBy("warehouse_sk", "item_sk")
        .agg(
            sum_net_sales(col("sold_date") < day).alias("net_before"),
            sum_net_sales(col("sold_date") >= day).alias("net_after"),
        )
    )
    return (
        join_item_dim(item_totals, items)
        .groupBy("warehouse_sk", "i_item_id")
        .agg(*sum_derived_money_columns("net_before", "net_after"))
    )


def split_orders(
    sales: DataFrame, returns: DataFrame, start: date = QUARTER_START, days: int = 60
) -> DataFrame:
    """Summarise shipments of multi-warehouse orders in a date window, by channel and return status."""
    order_keys = ["channel", "order_number"]
    shipped_in_window = in_date_window("ship_date", start, days)
    multi_warehouse_orders = (
        sales.where(in_channels(CATALOG, WEB) & isnotnull("warehouse_sk"))
        .groupBy(*order_keys)
        .agg(
            F.expr("min(warehouse_sk) < max(warehouse_sk) AS split"),
            count_if(shipped_in_window).alias("lines"),
            sum_stored_money(when(shipped_in_window, col("ext_sales_price"))).alias(
                "sales_amt"
            ),
            sum_stored_money(when(shipped_in_window, col("net_profit"))).alias(
                "profit"
            ),
        )
        .where("split AND lines > 0")
    )
    return_counts = returns.groupBy(*order_keys).agg(count("*").alias("returns"))
    return (
        multi_warehouse_orders.join(return_counts, order_keys, "left")
        .groupBy("channel", isnotnull("returns").alias("returned"))
        .agg(
            count("*").alias("order_count"),
            *sum_derived_money_columns("sales_amt", "profit"),
        )
    )


def _rank_thresholds(
    ratios: DataFrame, measures: Collection[str], top: int
) -> DataFrame:
    """Return the per-channel minimum of each of two measures over the `top` items by either measure."""

    def select_top_items(measure: str) -> DataFrame:
        # Spark limits each partition to the top rows per channel before shuffling for this window. Ties are broken
        # by the other measure in ascending order, so tied rows dropped by the limit could not lower a threshold.
        row_number = F.row_number().over(
            Window.partitionBy("channel").orderBy(desc(measure), *measures)
        )
        return ratios.withColumn("place", row_number).where(col("place") <= top)

    min_exprs = (F.min(measure).alias(f"{measure}_bar") for measure in measures)
    return union_all(map(select_top_items, measures)).groupBy("channel").agg(*min_exprs)


def most_returned_items(
    sales: DataFrame, returns: DataFrame, top: int = 10, min_lines: int = 5
) -> DataFrame:
    """Find each channel's `top` items by return ratio (quantity or amount), including both ranks and all ties.

    A rank depends only on higher ratios, so ratios below the minimum among the top items are pruned before ranking.
    """
    measures = {
        "return": ratio(sum_or_zero("return_quantity"), F.sum("quantity")),
        "currency": money_ratio(
            sum_stored_money("return_amt"), sum_stored_money("ext_sales_price")
        ),
    }
    valid_sales = sales.where("quantity > 0 AND ext_sales_price > 0")
    ratios = materialize(
        join_returns(
            valid_sales, returns, "return_quantity", "return_amt", by_item=True
        )
        .groupBy("channel", "item_sk")
        .agg(
            count("*").alias("lines"),
            *(expr.alias(name) for name, expr in measures.items()),
        )
        .where(col("lines") >= min_lines)
        .drop("lines")
    )
    thresholds = stage(_rank_thresholds(ratios, measures, top))
    measure_structs = array(
        *(
            build_struct(measure=lit(name), ratio=col(name), bar=col(f"{name}_bar"))
            for name in measures
        )
    )
    candidates = materialize(
        salted_join(ratios, thresholds, ["channel"], spread_by=["item_sk"])
        .select("channel", "item_sk", inline(measure_structs))
        .where("ratio >= bar")
        .drop("bar")
    )
    release(thresholds)
    return (
        with_descending_rank(
            candidates, ["channel", "measure"], "ratio", spread_by=["item_sk"]
        )
        .groupBy("channel", "item_sk")
        .agg(
            *(
                F.expr(f"max(if(measure = '{name}', ratio, NULL)) AS {name}_ratio")
                for name in measures
            ),
            *(
                F.expr(f"int(max(if(measure = '{name}', rank, NULL))) AS {name}_rank")
                for name in measures
            ),
        )
        .where(least("return_rank", "currency_rank") <= top)
    )


def repurchased_items(
    sales: DataFrame, returns: DataFrame, items: DataFrame, within_days: int = 180
) -> DataFrame:
    """Summarise, per product, store line items that the customer returned and then repurchased by catalog.

    Both sides are reduced to one row per customer, item and date before the join. The standard deviation is
    computed from integer sums, which can be re-aggregated without losing precision.
    """
    store_returns = (
        sales.where(in_channels(STORE))
        .join(returns.drop("outlet_sk"), [*LINE_KEY, "customer_sk"])
        .groupBy("customer_sk", "item_sk", "returned_date")
        .agg(
            count("*").alias("lines"),
            sum_or_zero("quantity").alias("sold_qty"),
            sum_or_zero("return_quantity").alias("returned_qty"),
            count("quantity").alias("known"),
            F.expr(
                "sum(cast(bigint(quantity) * quantity AS decimal(19,0))) AS squares"
            ),
        )
    )
    catalog_purchases = (
        sales.where(in_channels(CATALOG))
        .selectExpr("customer_sk AS buyer_sk", "item_sk AS ordered_sk", "sold_date")
        .distinct()
    )
    in_repurchase_window = datediff("sold_date", "returned_date").between(
        0, within_days
    )
    is_repurchase = (
        F.expr("customer_sk = buyer_sk AND item_sk = ordered_sk") & in_repurchase_window
    )
    sum_exprs = sum_columns("lines", "sold_qty", "returned_qty", "known", "squares")
    item_totals = (
        store_returns.join(catalog_purchases, is_repurchase, "left_semi")
        .groupBy("item_sk")
        .agg(*sum_exprs)
    )
    variance = "double(squares * known - cast(sold_qty AS decimal(19,0)) * sold_qty) / known / (known - 1)"
    return (
        join_item_dim(item_totals, items)
        .groupBy("i_item_id")
        .agg(*sum_exprs)
        .selectExpr(
            "* EXCEPT (known, squares)",
            f"if(known > 1, sqrt({variance}), NULL) AS stddev_qty",
        )
    )
