"""Skew-resistant joins that stay balanced when one key accounts for a large share of the rows.

None of them forces a broadcast. Spark broadcasts a side whose estimated size is below its threshold;
otherwise these joins shuffle without sending all rows of a hot key to one task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from benchlake.session import get_shuffle_partitions

MIN_SALTS = 16
BUCKETS_PER_PARTITION = 64
FILTER_BUCKETS = 1 << 18


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys`, treating nulls as equal like `groupBy` does. Key columns come from `rows`."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(other.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a salted, null-safe join with a lookup much smaller than `rows`, such as one row per group.

    Every key is salted with a hash of the `spread_by` columns, and the lookup is replicated once per salt.
    """
    return _join_with_salt(
        rows, lookup, keys, spread_by, how, lit(_choose_salt_count(lookup, keys))
    )


def _choose_salt_count(lookup: DataFrame, keys: Sequence[str]) -> int:
    """Target half the shuffle partition count, so that a key with half of all rows overloads no partition.

    Spark decides whether to broadcast from the lookup's size before replication. A broadcastable lookup needs
    no salting and must not be replicated that many times, so it gets the minimum, `MIN_SALTS`.
    """
    target_salts = get_shuffle_partitions(lookup.sparkSession) // 2
    if target_salts <= MIN_SALTS:
        return MIN_SALTS
    return MIN_SALTS if _may_be_broadcast(lookup.select(*keys)) else target_salts


def _may_be_broadcast(df: DataFrame) -> bool:
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        estimated_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def hot_key_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Perform a null-safe join that salts only hot keys.

    Use this when the lookup grows with the data and is too large to replicate in full. One pass counts the keys
    of `rows` by hash bucket; pass `sized_by` if it is a cheaper source of the same keys. Each bucket larger than
    the average shuffle partition is salted in proportion to its size. Key types must match across all inputs.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    bucket = pmod(xxhash64(*keys), lit(BUCKETS_PER_PARTITION * num_partitions))
    salts = _salts_per_bucket(
        (rows if sized_by is None else sized_by).select(bucket.alias("bucket")),
        num_partitions,
    )
    if not salts:
        return null_safe_join(rows, lookup, keys, how)
    salt_count_map = expr(
        f"map({', '.join(f'{bucket_id}L, {count}' for bucket_id, count in salts.items())})"
    )
    return _join_with_salt(
        rows, lookup, keys, spread_by, how, coalesce(salt_count_map[bucket], lit(1))
    )


def _salts_per_bucket(buckets_df: DataFrame, num_partitions: int) -> dict[int, int]:
    """Return the salt count for each skewed bucket.

    Salted keys can hash to the same partition, so each is sized to a quarter of the average partition.
    """
    sizes = dict(buckets_df.groupBy("bucket").count().collect())
    target_size = max(sum(sizes.values()) / num_partitions, 1)
    return {
        bucket_id: math.ceil(4 * size / target_size)
        for bucket_id, size in sizes.items()
        if size > target_size
    }


def _join_with_salt(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
    num_salts: Column,
) -> DataFrame:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    salted_df = rows.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    replicated_df = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def in_large_group(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that flags groups that may be too large for one task. It is constant within a group.

    One pass counts the keys of `rows` by hash bucket. Several groups can hash to the same partition, so a bucket
    counts as large when it exceeds a quarter of the average shuffle partition.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    bucket, sizes = _count_by_bucket(rows, keys, BUCKETS_PER_PARTITION * num_partitions)
    target_size = sum(sizes.values()) / num_partitions
    return bucket.isin(
        [bucket_id for bucket_id, size in sizes.items() if 4 * size > target_size]
    )


def _count_by_bucket(
    rows: DataFrame, keys: Sequence[str], num_buckets: int
) -> tuple[Column, dict[int, int]]:
    """Return the hash bucket expression and the row count of each non-empty bucket."""
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    return bucket, dict(rows.groupBy(bucket).count().collect())


def group_colocated_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    group_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join, colocating rows by `group_keys`, a subset of `keys`. Large groups are partitioned by all keys.

    A regular join scatters each group across all tasks, so a subsequent aggregation shuffles most rows again. Falls
    back to a regular join if Spark may broadcast `other`, or if there are too few groups to balance the tasks. The
    full join key must not be skewed, and key types must match on both sides.
    """
    fallback_df = rows.join(other, list(keys), how)
    if _may_be_broadcast(other):
        return fallback_df
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    num_buckets = BUCKETS_PER_PARTITION * num_partitions
    bucket, sizes = _count_by_bucket(rows, group_keys, num_buckets)
    if len(sizes) < num_buckets:
        return fallback_df
    mean_size = sum(sizes.values()) / num_buckets
    is_skewed = bucket.isin(
        [bucket_id for bucket_id, size in sizes.items() if size > 2 * mean_size]
    )
    partition_id = pmod(
        when(is_skewed, xxhash64(*keys)).otherwise(bucket), lit(num_partitions)
    ).cast("int")
    left, right = (
        df.withColumn("_task", partition_id).repartitionById(num_partitions, "_task")
        for df in (rows, other)
    )
    # Including the partition ID in the join keys avoids another shuffle.
    return left.join(right, [*keys, "_task"], how).drop("_task")


def prefilter_by_key_hash(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose key isn't in `lookup`, without shuffling `rows`. Matching rows are always kept.

    Only the keys' hash buckets are broadcast, at most `FILTER_BUCKETS` of them. A large lookup fills every
    bucket, in which case no rows are dropped.
    """
    bucket = pmod(xxhash64(*keys), lit(FILTER_BUCKETS))
    lookup_buckets_df = lookup.select(bucket.alias("_bucket")).distinct()
    return rows.join(
        broadcast(lookup_buckets_df), bucket == col("_bucket"), "left_semi"
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window over `keys` but without sending each group to one task."""
    totals_df = rows.groupBy(*keys).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return salted_join(rows, totals_df, keys, spread_by)


def filter_unique_keys(dimension_df: DataFrame, key: str) -> DataFrame:
    """Keep dimension rows whose natural key occurs exactly once, so that joins never duplicate fact rows."""
    key_count = F.count("*").over(Window.partitionBy(key))
    return (
        dimension_df.withColumn("_entries", key_count)
        .where("_entries = 1")
        .drop("_entries")
    )
