"""Reports with subtotals along the product hierarchy."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    col,
    count,
    desc,
    expr,
    grouping_id,
    isnotnull,
    month,
    when,
    year,
)

from benchlake.functions.numbers import (
    money_ratio,
    sum_stored_money_columns,
    sum_derived_money_columns,
)
from benchlake.operators.frames import union_all
from benchlake.operators.joins import hot_key_join, prefilter_by_key_hash, salted_join
from benchlake.operators.ordered import top_rows
from benchlake.session import stage
from benchlake.workload.schema import STORE, in_channels, join_item_dim

PRODUCT_COLUMNS = ("i_category", "i_class", "i_brand", "i_item_id")
HIERARCHY_COLUMNS = (*PRODUCT_COLUMNS, "sold_year", "sold_month", "outlet_sk")


def compute_margin_rollup(
    sales: DataFrame, items: DataFrame, limit: int = 100
) -> DataFrame:
    """Compute store gross margin overall (level 2), per category (1) and per class (0), ranked within each parent.

    Rows are sorted by margin within each parent, so the limit never drops a row that outranks a retained one.
    Ranks can therefore be computed after applying the limit.
    """
    item_totals = (
        sales.where(in_channels(STORE))
        .groupBy("item_sk")
        .agg(*sum_stored_money_columns(profit="net_profit", revenue="ext_sales_price"))
    )
    margins = (
        join_item_dim(item_totals, items)
        .rollup("i_category", "i_class")
        .agg(
            expr("int(grouping(i_category) + grouping(i_class)) AS level"),
            money_ratio(F.sum("profit"), F.sum("revenue")).alias("gross_margin"),
        )
        .withColumn("parent", expr("if(level = 0, i_category, NULL)"))
    )
    sort_order = [
        desc("level"),
        *map(asc_nulls_last, ("parent", "gross_margin", "i_category", "i_class")),
    ]
    rank = F.rank().over(
        Window.partitionBy("level", "parent").orderBy(asc_nulls_last("gross_margin"))
    )
    return (
        top_rows(margins, sort_order, limit)
        .select(
            "position",
            "level",
            "i_category",
            "i_class",
            "gross_margin",
            rank.alias("rank_in_parent"),
        )
        .orderBy("position")
    )


def find_top_hierarchy_groups(
    sales: DataFrame, items: DataFrame, top: int = 100
) -> DataFrame:
    """Return each category's `top` groups by store sales across all product and time levels, including ties.

    Levels below product have almost as many groups as input rows, so they are only computed for candidate
    products. The product levels set a sales threshold per category, and a product is pruned if the sum of its
    positive line amounts, an upper bound for any of its subgroups, is below that threshold.
    """
    line_amount = expr("quantity * sales_price")
    store_sales = sales.where(in_channels(STORE) & isnotnull("sold_date")).withColumns(
        {
            "sold_year": year("sold_date"),
            "sold_month": month("sold_date"),
            "sales_amt": line_amount,
            "credits": when(
                (col("quantity") < 0) != (col("sales_price") < 0), line_amount
            ),
        }
    )
    amount_columns = ("sales_amt", "credits")
    item_totals = store_sales.groupBy("item_sk").agg(
        *sum_derived_money_columns(*amount_columns)
    )
    coarse_totals = stage(
        _compute_subtotals(
            join_item_dim(item_totals, items),
            range(1, len(PRODUCT_COLUMNS) + 1),
            *amount_columns
        )
    )
    thresholds = (
        _top_groups_per_category(coarse_totals, top)
        .groupBy("i_category")
        .agg(when(count("*") >= top, F.min("sales_amt")).alias("bar"))
    )
    products = salted_join(
        coarse_totals.where(col("depth") == len(PRODUCT_COLUMNS)),
        thresholds,
        ["i_category"],
        spread_by=PRODUCT_COLUMNS,
    )
    candidate_products = products.where("bar IS NULL OR sales_amt - credits >= bar")
    item_versions = hot_key_join(
        items,
        candidate_products,
        PRODUCT_COLUMNS,
        spread_by=["i_item_sk"],
        how="left_semi",
    )
    candidate_items = stage(
        item_versions.selectExpr("i_item_sk AS item_sk", *PRODUCT_COLUMNS)
    )
    detail_columns = HIERARCHY_COLUMNS[len(PRODUCT_COLUMNS) :]
    detail_sales = stage(
        prefilter_by_key_hash(store_sales, candidate_items, ["item_sk"])
        .groupBy("item_sk", *detail_columns)
        .agg(*sum_derived_money_columns("sales_amt"))
    )
    candidate_sales = hot_key_join(
        detail_sales, candidate_items, ["item_sk"], spread_by=detail_columns
    )
    fine_totals = _compute_subtotals(
        candidate_sales,
        range(len(PRODUCT_COLUMNS) + 1, len(HIERARCHY_COLUMNS) + 1),
        "sales_amt",
    )
    return _top_groups_per_category(
        union_all([coarse_totals, fine_totals]), top
    ).select("depth", *HIERARCHY_COLUMNS, "sales_amt", "rank_in_category")


def _compute_subtotals(
    df: DataFrame, depths: Iterable[int], *amount_columns: str
) -> DataFrame:
    grouping_sets = [HIERARCHY_COLUMNS[:depth] for depth in depths]
    depth = len(grouping_sets[-1]) - bit_count(grouping_id())
    return df.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        depth.alias("depth"), *sum_derived_money_columns(*amount_columns)
    )


def _top_groups_per_category(groups: DataFrame, top: int) -> DataFrame:
    # Spark limits each partition to the top groups per category before the shuffle for this window.
    rank = F.rank().over(Window.partitionBy("i_category").orderBy(desc("sales_amt")))
    return groups.withColumn("rank_in_category", rank).where(
        col("rank_in_category") <= top
    )
