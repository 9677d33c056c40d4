"""Column statistics: exact profiles, and sketch-based estimates that avoid shuffling raw values."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
    when,
)

from benchlake.functions.json_text import build_struct
from benchlake.functions.numbers import sum_or_zero
from benchlake.operators.frames import any_of, create_literal_df, union_all

SKETCH_SHARDS = 256


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and exact distinct counts, and its minimum and maximum as strings.

    Columns of the same type are unpivoted together, so values keep their native sort order and each column
    is read once. Duplicate values are combined before the shuffle.
    """
    columns_by_type = defaultdict(list)
    for position, (name, data_type) in enumerate(df.dtypes):
        columns_by_type[data_type].append(col(name).alias(str(position)))
    value_cols = [f"value_{index}" for index in range(len(columns_by_type))]
    value_counts_df = union_all(
        df.unpivot([], columns, "position", value_col)
        .groupBy("position", value_col)
        .count()
        for value_col, columns in zip(value_cols, columns_by_type.values(), strict=True)
    )
    has_value = any_of(map(isnotnull, value_cols))
    column_names = [(str(position), name) for position, name in enumerate(df.columns)]
    return (
        union_all(
            [
                value_counts_df,
                create_literal_df(
                    df.sparkSession, column_names, "position string, name string"
                ),
            ]
        )
        .groupBy("position")
        .agg(
            F.max("name").alias("column_name"),
            sum_or_zero("count").alias("row_count"),
            sum_or_zero(when(~has_value, col("count"))).alias("null_count"),
            count_if(has_value).alias("distinct_count"),
            coalesce(
                *(F.min(value_col).cast("string") for value_col in value_cols)
            ).alias("min_value"),
            coalesce(
                *(F.max(value_col).cast("string") for value_col in value_cols)
            ).alias("max_value"),
        )
        .drop("position")
    )


def sketch_shard() -> Column:
    """Return a shard key for merging per-partition sketches in two stages, so that no task merges them all."""
    return (spark_partition_id() % SKETCH_SHARDS).alias("shard")


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the non-null values of integer columns whose estimated share of the rows is at least `min_share`.

    Uses a single pass with one mergeable frequent-items sketch per column. The error is below `min_share` / 4.
    """
    # At most 1 / min_share values can qualify; reserve an extra slot for null, which the sketch also counts.
    top_k = int(1 / min_share) + 2
    max_items = 16 * top_k
    sketches = (
        build_struct(
            column_name=lit(name),
            sketch=expr(f"approx_top_k_accumulate(bigint(`{name}`), {max_items})"),
        )
        for name in columns
    )
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items}), {top_k})"
    )
    return (
        df.groupBy(sketch_shard())
        .agg(count("*").alias("rows"), array(*sketches).alias("sketches"))
        .select("rows", inline("sketches"))
        .groupBy("column_name")
        .agg(F.sum("rows").alias("rows"), top_items.alias("top"))
        .select("rows", "column_name", inline("top"))
        .where(col("item").isNotNull() & (col("count") >= col("rows") * min_share))
        .select(
            "column_name",
            col("item").alias("value"),
            col("count").alias("estimated_rows"),
        )
    )
