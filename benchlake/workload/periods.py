"""Daily, weekly and monthly sales reports. Every window partition is bounded in size by the number of dates."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    dayofweek,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    pmod,
    struct,
    unix_date,
    when,
    year,
)

from benchlake.functions.dates import month_start
from benchlake.functions.numbers import (
    MONEY_TYPE,
    money_ratio,
    sum_stored_money_columns,
    sum_derived_money_columns,
    sum_or_zero,
)
from benchlake.operators.frames import create_literal_df
from benchlake.workload.schema import CATALOG, STORE, WEB, in_channels, join_item_dim

WEEKDAYS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")


def weekday_sales_ratios(sales: DataFrame, weeks_apart: int = 53) -> DataFrame:
    """Divide each weekday's web and catalog sales by those of the same weekday `weeks_apart` weeks later."""
    weekday = dayofweek("sold_date") - 1
    weekly_sales = (
        sales.where(in_channels(WEB, CATALOG) & isnotnull("sold_date"))
        .groupBy("sold_date")
        .agg(F.sum("ext_sales_price").alias("amount"))
        .groupBy(date_sub("sold_date", weekday).alias("week_start"))
        .agg(
            *(
                F.sum(when(weekday == index, col("amount"))).alias(day)
                for index, day in enumerate(WEEKDAYS)
            )
        )
    )
    ratios = (
        money_ratio(col(day), col(f"later.{day}")).alias(f"{day}_ratio")
        for day in WEEKDAYS
    )
    week_offset_window = Window.partitionBy(
        pmod(unix_date("week_start"), lit(7 * weeks_apart))
    ).orderBy("week_start")
    return (
        weekly_sales.withColumn(
            "later", lead(struct("week_start", *WEEKDAYS)).over(week_offset_window)
        )
        .where(datediff("later.week_start", "week_start") == 7 * weeks_apart)
        .select("week_start", *ratios)
    )


def date_window_totals(
    sales: DataFrame, windows: Iterable[tuple[date, int, str]]
) -> DataFrame:
    """Aggregate line count, revenue and profit for each (start_date, days, channel) window, bounds inclusive.

    Parameters are bound as typed rows, and all windows are computed from a single daily aggregation.
    """
    unique_windows = list(dict.fromkeys(windows))
    windows_df = create_literal_df(
        sales.sparkSession, unique_windows, "start_date date, days int, channel string"
    )
    if any(days < 0 for _, days, _ in unique_windows):
        raise ValueError("a window cannot end before it starts")
    earliest_start = min((start for start, _, _ in unique_windows), default=date.max)
    daily_totals = (
        sales.where(
            in_channels(*{channel for _, _, channel in unique_windows})
            & (col("sold_date") >= earliest_start)
        )
        .groupBy("channel", "sold_date")
        .agg(
            count("*").alias("lines"),
            *sum_stored_money_columns(revenue="ext_sales_price", profit="net_profit"),
        )
    )
    return (
        windows_df.selectExpr(
            "start_date", "days", "channel", "explode(sequence(0, days)) AS day_no"
        )
        .withColumn("sold_date", date_add("start_date", "day_no"))
        .join(daily_totals, ["channel", "sold_date"], "left")
        .groupBy("start_date", "days", "channel")
        .agg(
            sum_or_zero("lines").alias("lines"),
            *sum_derived_money_columns("revenue", "profit"),
        )
    )


def cumulative_web_exceeds_store(sales: DataFrame) -> DataFrame:
    """Return the days an item's cumulative web sales exceed its cumulative store sales, once it has sold in both."""
    price = coalesce("sales_price", lit(0).cast("decimal(7,2)"))
    running_window = (
        Window.partitionBy("item_sk")
        .orderBy("sold_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        F.sum(channel).over(running_window).cast(MONEY_TYPE).alias(f"{channel}_total")
        for channel in (WEB, STORE)
    )
    return (
        sales.where(in_channels(WEB, STORE) & isnotnull("sold_date"))
        .groupBy("item_sk", "sold_date")
        .agg(
            *(
                F.sum(when(in_channels(channel), price)).alias(channel)
                for channel in (WEB, STORE)
            )
        )
        .select("item_sk", "sold_date", *running_totals)
        .where("web_total > store_total")
    )


def outlier_brand_months(
    sales: DataFrame, items: DataFrame, threshold_pct: int = 10
) -> DataFrame:
    """Return months where a brand's channel sales deviate over `threshold_pct` percent from the year's monthly mean."""
    series_columns = ("channel", "i_category", "i_brand")
    monthly_item_sales = (
        sales.where("sold_date IS NOT NULL")
        .groupBy("channel", "item_sk", month_start("sold_date").alias("month"))
        .agg(*sum_stored_money_columns(sales_amt="ext_sales_price"))
    )
    month_window = Window.partitionBy(*series_columns).orderBy("month")
    year_window = Window.partitionBy(*series_columns, year("month"))
    return (
        join_item_dim(monthly_item_sales, items)
        .groupBy(*series_columns, "month")
        .agg(*sum_derived_money_columns("sales_amt"))
        .withColumn("previous_amt", lag("sales_amt").over(month_window))
        .withColumn("next_amt", lead("sales_amt").over(month_window))
        .withColumns(
            {
                "year_amt": F.sum("sales_amt").over(year_window),
                "months": count("*").over(year_window).cast("int"),
            }
        )
        .where(
            f"year_amt > 0 AND abs(sales_amt * months - year_amt) * 100 > year_amt * {threshold_pct:d}"
        )
        .selectExpr(
            *series_columns,
            "month",
            "sales_amt",
            "double(year_amt) / months AS year_mean",
            "previous_amt",
            "next_amt",
        )
    )


def shipping_delays(
    sales: DataFrame, upper_bounds: Sequence[int] = (30, 60, 90, 120)
) -> DataFrame:
    """Count catalog and web lines per warehouse and outlet, bucketed by days to ship."""
    delay_days = datediff("ship_date", "sold_date")
    bucket_index = sum((delay_days > bound).cast("int") for bound in upper_bounds)
    bucket_names = [*(f"days_{bound}" for bound in upper_bounds), "days_over"]
    return (
        sales.where(
            in_channels(CATALOG, WEB) & isnotnull("sold_date") & isnotnull("ship_date")
        )
        .withColumn("band", bucket_index)
        .groupBy("channel", "warehouse_sk", "outlet_sk")
        .agg(
            *(
                expr(f"count_if(band = {index}) AS {name}")
                for index, name in enumerate(bucket_names)
            )
        )
    )
