"""Running totals, ranks and row numbers for groups of any size.

A window sorts a whole group in one task. These operators split each group into ordered blocks instead. Each
block gets a header row that aggregates all preceding blocks, so the window only has to run within the block.
The input is read twice: materialize it if it is expensive and doesn't end in a shuffle that Spark can reuse.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    first,
    floor,
    get,
    lit,
    log1p,
    monotonically_increasing_id,
    shiftright,
    signum,
    spark_partition_id,
    when,
)

from benchlake.operators.frames import union_all
from benchlake.operators.joins import hot_key_join
from benchlake.session import materialize

BANDS_PER_E_FOLD = 1024

# monotonically_increasing_id() stores the row index in these lower bits and the partition ID in the upper bits.
_INDEX_BITS = 33

Order = Sequence[str | Column]


def log_bucket(value: Column) -> Column:
    """Return a log-scale bucket ID that is non-decreasing in `value`. A bucket spans about 0.1% of 1 + |value|."""
    double_value = value.cast("double")
    return floor(signum(double_value) * log1p(F.abs(double_value)) * BANDS_PER_E_FOLD)


def range_blocks(
    rows: DataFrame, order_by: Sequence[str], name: str = "block"
) -> DataFrame:
    """Range-partition `rows` into evenly sized blocks by `order_by`, add the block ID and materialize the result."""
    return materialize(
        rows.repartitionByRange(*order_by).withColumn(name, spark_partition_id())
    )


def with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    block: Column | None,
    **amounts: Column,
) -> DataFrame:
    """Add each amount's inclusive running sum as `<name>` and its group total as `<name>_total`.

    `block` must be non-decreasing along `order_by`. Pass None if every group is known to fit in one task: the rows
    are then read once and shuffled without the extra header columns.
    """
    if block is None:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        running_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running = {
            name: F.sum(amount).over(running_window) for name, amount in amounts.items()
        }
        totals = {
            f"{name}_total": F.sum(amount).over(full_window)
            for name, amount in amounts.items()
        }
        return rows.withColumns(running | totals)
    return _with_running_aggregates(
        rows.withColumn("_block", block),
        keys,
        order_by,
        F.sum,
        amounts,
        up_to=Window.currentRow,
    )


def with_preceding_max(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    block: Column,
    name: str,
    value: Column,
) -> DataFrame:
    """Add the maximum `value` over the group's preceding rows, or null for its first row."""
    blocks_df = rows.withColumn("_block", block)
    return _with_running_aggregates(
        blocks_df, keys, order_by, F.max, {name: value}, up_to=-1
    ).drop(f"{name}_total")


def _with_running_aggregates(
    blocks_df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    agg_func: Callable[[str], Column],
    values: Mapping[str, Column],
    up_to: int,
) -> DataFrame:
    data_df = blocks_df.withColumns({**values, "_header": lit(False)})
    group_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    headers_df = (
        data_df.groupBy(*keys, "_block")
        .agg(*(agg_func(name).alias(name) for name in values))
        .select(
            *keys,
            "_block",
            lit(True).alias("_header"),
            *(
                agg_func(name).over(full_window).alias(f"{name}_total")
                for name in values
            ),
            *(agg_func(name).over(preceding_window).alias(name) for name in values),
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(
        desc("_header"), *order_by
    )
    running_window = block_window.rowsBetween(Window.unboundedPreceding, up_to)
    running = {name: agg_func(name).over(running_window) for name in values}
    totals = {
        f"{name}_total": first(f"{name}_total").over(running_window) for name in values
    }
    return (
        union_all([data_df, headers_df])
        .withColumns(running | totals)
        .where("NOT _header")
        .drop("_block", "_header")
    )


def with_descending_rank(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    spread_by: Sequence[str],
    name: str = "rank",
) -> DataFrame:
    """Add each row's descending rank: 1 plus the number of rows in its group with a strictly greater `value`."""
    ties_df = rows.groupBy(*keys, value).agg(count("*").alias("_ties"))
    running_df = with_running_sums(
        ties_df, keys, [desc(value)], -log_bucket(col(value)), _reached=col("_ties")
    )
    ranks_df = running_df.select(*keys, value, expr("_reached - _ties + 1").alias(name))
    return hot_key_join(rows, ranks_df, [*keys, value], spread_by)


def with_global_row_number(
    rows: DataFrame, order_by: Order, name: str, after: int = 0
) -> DataFrame:
    """Add global row numbers from `after` + 1, regardless of partitioning. `order_by` must be a total order."""
    numbered_df, _ = number_rows_without_shuffle(
        rows.repartitionByRange(*order_by), order_by, name, after
    )
    return numbered_df


def number_rows_without_shuffle(
    rows: DataFrame, order_by: Order, name: str, after: int = 0, where: str = "true"
) -> tuple[DataFrame, int]:
    """Number rows from `after` + 1 without a shuffle, ordered by partition and then by `order_by`.

    Rows that don't match the `where` predicate get null. Returns the materialized DataFrame and the last row number.
    Only one count per partition is collected to the driver.
    """
    predicate = expr(where)
    sorted_df = rows.sortWithinPartitions(predicate.desc(), *order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _INDEX_BITS).cast("int")
    sizes = dict(indexed_df.where(predicate).groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=after,
        )
    )
    offsets_array = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    row_number = (
        get(offsets_array, partition_id) + col("_place") % (1 << _INDEX_BITS) + 1
    )
    return (
        indexed_df.withColumn(name, when(predicate, row_number)).drop("_place"),
        offsets[-1],
    )


def top_rows(rows: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the first `limit` rows by `order_by` with a 1-based `position`. Each task keeps at most `limit` rows."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")
