"""Exact quantiles per group, without collecting a group's values in one task as `percentile` does.

Rows are first counted by value, then cumulative counts are computed within value ranges (bands). Use a unit
in which values are roughly integers, such as microseconds, to bound the number of distinct values per band.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when

from benchlake.functions.histograms import quantile_rank
from benchlake.operators.frames import union_all
from benchlake.operators.ordered import BANDS_PER_E_FOLD, log_bucket, with_running_sums

# Minimum band width. For much larger values, a band spans about 0.1% of the value.
BAND_WIDTH = 1 << 13


def _aggregate_value_weights(
    df: DataFrame, keys: Sequence[str], column: str, weight: Column
) -> DataFrame:
    """Return each group's distinct non-null values with their `weight` and band."""
    weights_df = (
        df.where(isnotnull(column)).groupBy(*keys, column).agg(weight.alias("weight"))
    )
    return weights_df.withColumn(
        "_band", log_bucket(col(column) / (BAND_WIDTH * BANDS_PER_E_FOLD))
    )


def _group_cumulative_weights(
    weights_df: DataFrame, keys: Sequence[str], column: str
) -> GroupedData:
    """Add the cumulative weight (`reached`) and the group's `total` weight, then group for aggregation."""
    running_df = with_running_sums(
        weights_df, keys, [column], col("_band"), reached=col("weight")
    )
    return running_df.withColumnRenamed("reached_total", "total").groupBy(
        *keys, "total"
    )


def _value_at_rank(column: str, rank: Column) -> Column:
    return F.min(when(col("reached") >= rank, col(column)))


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    name: str,
    *extra_aggs: Column,
    is_large: Column | None = None
) -> DataFrame:
    """Return each group's non-null count (`total`) and median, averaging the middle two values for even counts.

    `extra_aggs` are computed in the same pass. They receive one row per distinct value, with its
    row count as `weight`.

    If `is_large` is given (see `in_large_group`), small groups skip the shuffle that counts rows by value: each forms
    a single band in which every row has a `weight` of 1. This adds scans of `df`, so materialize it first.
    """
    low = _value_at_rank(column, expr("(total + 1) div 2"))
    high = _value_at_rank(column, expr("total div 2 + 1"))
    if is_large is None:
        weights_df = _aggregate_value_weights(df, keys, column, count("*"))
    else:
        small_df = df.where(~is_large & isnotnull(column)).selectExpr(
            *keys, column, "1L AS weight", "0L AS _band"
        )
        weights_df = union_all(
            [
                small_df,
                _aggregate_value_weights(df.where(is_large), keys, column, count("*")),
            ]
        )
    return _group_cumulative_weights(weights_df, keys, column).agg(
        ((low + high) / 2).alias(name), *extra_aggs
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, str],
    weight: str | None = None,
) -> DataFrame:
    """Return each group's `total` weight and one column per named quantile.

    A quantile is the smallest value whose cumulative weight reaches the given fraction of the total.
    """
    aggs = (
        _value_at_rank(column, quantile_rank(col("total"), q)).alias(name)
        for name, q in quantiles.items()
    )
    weights_df = _aggregate_value_weights(
        df, keys, column, F.sum(weight) if weight else count("*")
    )
    return _group_cumulative_weights(weights_df, keys, column).agg(*aggs)
