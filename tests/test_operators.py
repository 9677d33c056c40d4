"""Tests comparing the generic operators with brute-force results on skewed, multi-partition data."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, expr, inline, spark_partition_id

from benchlake.operators import constraints, joins, ordered, quantiles
from benchlake.operators.frames import create_literal_df
from benchlake.operators.keys import UniqueKey, ForeignKey, audit_keys
from benchlake.operators.statistics import find_frequent_values, profile_columns
from tests.support import (
    MULTI_PARTITION_CONF,
    assert_same_rows,
    executed_plan,
    settings,
)

RNG = random.Random(3)
ROWS = [
    (
        row_id,
        RNG.choice(["hot"] * 5 + ["a", "b", f"k{row_id % 50}", None]),
        RNG.choice([0, -3, 10**12, RNG.randrange(-5000, 5000)]),
    )
    for row_id in range(3000)
]
LOOKUP = [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)]


@pytest.fixture
def rows(spark):
    with settings(spark, MULTI_PARTITION_CONF):
        yield create_literal_df(
            spark, ROWS, "id bigint, key string, value bigint"
        ).repartition(7)


def groups():
    grouped = defaultdict(list)
    for row_id, key, value in ROWS:
        grouped[key].append((value, row_id))
    return {key: sorted(group_rows) for key, group_rows in grouped.items()}


@pytest.mark.parametrize("join", [joins.salted_join, joins.hot_key_join])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_joins_match_null_safe_join(spark, rows, join, how):
    lookup_df = create_literal_df(spark, LOOKUP, "key string, found int")
    expected_df = joins.null_safe_join(rows, lookup_df, ["key"], how)
    assert_same_rows(
        join(rows, lookup_df, ["key"], ["id"], how), map(tuple, expected_df.collect())
    )


@pytest.mark.parametrize("join", [joins.salted_join, joins.hot_key_join])
def test_skew_joins_split_hot_key_across_partitions(spark, rows, join):
    joined_df = join(
        rows, create_literal_df(spark, LOOKUP, "key string, found int"), ["key"], ["id"]
    )
    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 1
    )


def test_hot_key_join_splits_every_hot_key(spark):
    facts_df = spark.range(20_000).selectExpr("id", "id % 100 AS key")
    with settings(
        spark, MULTI_PARTITION_CONF | {"spark.sql.shuffle.partitions": "400"}
    ):
        joined_df = joins.hot_key_join(
            facts_df, spark.range(100).toDF("key"), ["key"], ["id"]
        )
        row_counts = Counter(joined_df.select("key", spark_partition_id()).collect())
    assert row_counts.total() == 20_000 and max(row_counts.values()) <= 20_000 / 400


def test_salt_count_scales_with_shuffle_partitions(spark):
    facts_df = spark.range(5000).selectExpr("id", "id % 1 AS key")
    with settings(
        spark, MULTI_PARTITION_CONF | {"spark.sql.shuffle.partitions": "200"}
    ):
        joined_df = joins.salted_join(
            facts_df, spark.range(1).toDF("key"), ["key"], ["id"]
        )
        assert len(set(joined_df.select(spark_partition_id()).collect())) > 200 / 3


def test_broadcast_lookup_uses_minimum_salt_count(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert joins._choose_salt_count(spark.range(1000), ["id"]) == joins.MIN_SALTS
        assert joins._choose_salt_count(spark.range(10**7), ["id"]) == 100


def test_salted_join_rejects_full_join_to_avoid_duplicate_lookup_rows(rows):
    with pytest.raises(ValueError):
        joins.salted_join(rows, rows, ["key"], ["id"], "full")


def test_in_large_group_flags_only_high_frequency_keys(rows):
    flags_df = rows.select("key", joins.in_large_group(rows, ["key"])).distinct()
    assert_same_rows(
        flags_df, [(key, key in ("hot", "a", "b", None)) for key in groups()]
    )
    assert rows.where(~joins.in_large_group(rows.limit(0), ["key"])).count() == len(
        ROWS
    )


@pytest.fixture
def many_groups(spark):
    """Yield a DataFrame with thousands of small groups, 20% of its rows in group -1 and some null join keys."""
    key_expr = "CASE WHEN id % 5 = 0 THEN -1 WHEN id != 2 THEN id % 5003 END AS key"
    with settings(spark, MULTI_PARTITION_CONF):
        yield spark.range(20_000).selectExpr(
            "nullif(id, 1) AS id", key_expr, "id AS number"
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_colocated_join_matches_plain_join_on_null_and_duplicate_keys(many_groups, how):
    right_df = (
        many_groups.where("number % 3 > 0")
        .union(many_groups.where("number < 100"))
        .toDF("id", "key", "found")
    )
    expected = map(tuple, many_groups.join(right_df, ["id", "key"], how).collect())
    assert_same_rows(
        joins.group_colocated_join(many_groups, right_df, ["id", "key"], ["key"], how),
        expected,
    )


def test_colocated_join_splits_large_group_and_colocates_small_groups(many_groups):
    joined_df = joins.group_colocated_join(
        many_groups, many_groups.toDF("id", "key", "found"), ["id", "key"], ["key"]
    )
    key_partitions = joined_df.select("key", spark_partition_id()).collect()
    assert len(set(key_partitions)) < 1.05 * len({key for key, _ in key_partitions})
    assert (
        max(Counter(partition_id for _, partition_id in key_partitions).values())
        < 1.1 * len(key_partitions) / 5
    )
    assert "ENSURE_REQUIREMENTS" not in executed_plan(joined_df)


def test_colocated_join_partitions_by_join_key_when_group_cardinality_is_low(rows):
    joined_df = joins.group_colocated_join(
        rows, rows.toDF("id", "key", "found"), ["id", "key"], ["key"]
    )
    assert "hashpartitioning(id" in executed_plan(joined_df)


def test_colocated_join_broadcasts_small_table_without_shuffle(spark):
    facts_df, small_df = (
        spark.range(count).selectExpr("id", "id % 100000 AS key")
        for count in (10**7, 10)
    )
    plan = executed_plan(
        joins.group_colocated_join(facts_df, small_df, ["id", "key"], ["key"], "left")
    )
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


@pytest.mark.parametrize("in_blocks", [True, False])
def test_running_sums_and_totals(rows, in_blocks):
    block = ordered.log_bucket(col("value")) if in_blocks else None
    result_df = ordered.with_running_sums(
        rows, ["key"], ["value", "id"], block, sum=col("value")
    )
    expected = [
        (row_id, running_sum, sum(value for value, _ in group_rows))
        for group_rows in groups().values()
        for (_, row_id), running_sum in zip(
            group_rows, accumulate(value for value, _ in group_rows), strict=True
        )
    ]
    assert_same_rows(result_df.select("id", "sum", "sum_total"), expected)


def test_preceding_max_over_range_blocks(rows):
    blocks_df = ordered.range_blocks(rows, ["key", "value", "id"])
    result_df = ordered.with_preceding_max(
        blocks_df, ["key"], ["value", "id"], col("block"), "top", col("id")
    )
    expected = [
        (row_id, preceding_max)
        for group_rows in groups().values()
        for (_, row_id), preceding_max in zip(
            group_rows,
            [None, *accumulate((row_id for _, row_id in group_rows), max)],
            strict=False,
        )
    ]
    assert blocks_df.where("key = 'hot'").select("block").distinct().count() > 1
    assert_same_rows(result_df.select("id", "top"), expected)


def test_descending_rank_assigns_same_rank_to_ties(rows):
    expected = [
        (row_id, 1 + sum(other_value > value for other_value, _ in group_rows))
        for group_rows in groups().values()
        for value, row_id in group_rows
    ]
    assert_same_rows(
        ordered.with_descending_rank(rows, ["key"], "value", ["id"]).select(
            "id", "rank"
        ),
        expected,
    )


def test_global_row_numbers_are_consecutive_and_independent_of_partitioning(rows):
    expected = [
        (row_id, row_number)
        for row_number, (_, row_id) in enumerate(
            sorted((v, n) for n, _, v in ROWS), 101
        )
    ]
    for df in (rows, rows.coalesce(1)):
        assert_same_rows(
            ordered.with_global_row_number(df, ["value", "id"], "n", after=100).select(
                "id", "n"
            ),
            expected,
        )


def test_number_rows_without_shuffle_numbers_only_matching_rows(rows):
    numbered_df, last_number = ordered.number_rows_without_shuffle(
        rows, ["id"], "n", after=10, where="value > 0"
    )
    assert last_number == 10 + sum(value > 0 for _, _, value in ROWS)
    assert sorted(row.n for row in numbered_df.where("value > 0").collect()) == list(
        range(11, last_number + 1)
    )
    assert numbered_df.where("value <= 0 AND n IS NOT NULL").isEmpty()


def test_exact_median(rows):
    values_by_key = {
        key: [value for value, _ in group_rows] for key, group_rows in groups().items()
    }
    expected = [
        (key, len(values), float(statistics.median(values)))
        for key, values in values_by_key.items()
    ]
    assert_same_rows(quantiles.exact_median(rows, ["key"], "value", "median"), expected)


def test_exact_median_is_unchanged_when_only_large_groups_are_bucketed(rows):
    with_nulls_df = rows.withColumn(
        "value", expr("if(id % 9 = 0 OR key <=> 'k7', NULL, value)")
    )
    args = with_nulls_df, ["key"], "value", "median", expr("sum(value * weight)")
    expected = map(tuple, quantiles.exact_median(*args).collect())
    assert_same_rows(
        quantiles.exact_median(*args, is_large=joins.in_large_group(rows, ["key"])),
        expected,
    )


def test_weighted_quantiles(rows):
    result_df = quantiles.exact_quantiles(
        rows.withColumn("w", col("id") % 3 + 1), ["key"], "value", {"q": "0.37"}, "w"
    )
    expanded_values = {
        key: [v for v, n in group_rows for _ in range(n % 3 + 1)]
        for key, group_rows in groups().items()
    }
    expected = [
        (key, len(values), values[-(-37 * len(values) // 100) - 1])
        for key, values in expanded_values.items()
    ]
    assert_same_rows(result_df, expected)


def test_split_by_violations_accepts_nulls_and_preserves_all_rows(spark):
    df = create_literal_df(spark, [(1,), (0,), (None,)], "size int")
    valid_df, invalid_df = constraints.split_by_violations(
        df.withColumn(
            "violations", constraints.violations([constraints.positive("size")])
        )
    )
    assert_same_rows(valid_df, [(1,), (None,)])
    assert_same_rows(
        invalid_df.select("size", inline("violations")), [(0, "positive", "size")]
    )


def test_audit_keys_counts_rows_once_despite_duplicate_parent_keys(spark):
    tables = {
        "child": create_literal_df(
            spark,
            [(1, "a"), (1, "a"), (2, "b"), (2, "b"), (3, None)],
            "a int, b string",
        ),
        "parent": create_literal_df(
            spark, [(1, "a"), (1, "a"), (3, None)], "x bigint, y string"
        ),
        "nothing": create_literal_df(spark, [], "x int"),
    }
    parent_key = UniqueKey("parent", ("x", "y"))
    checks = {
        "reference": ForeignKey(UniqueKey("child", ("a", "b")), parent_key),
        "key": parent_key,
        "empty": UniqueKey("nothing", ("x",)),
    }
    expected = [("reference", 5, 4, 2, 1), ("key", 3, 3, 3, 2), ("empty", 0, 0, 0, 0)]
    assert_same_rows(audit_keys(tables, checks), expected)


def test_profile_columns_orders_values_by_native_type(spark):
    df = create_literal_df(
        spark,
        [(9, "é", None), (10, "Z", None), (10, None, None)],
        "n int, t string, d date",
    )
    expected = [
        ("n", 3, 0, 2, "9", "10"),
        ("t", 3, 1, 2, "Z", "é"),
        ("d", 3, 3, 0, None, None),
    ]
    assert_same_rows(profile_columns(df), expected)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 3 = 0 THEN NULL WHEN id % 3 = 1 AND id % 100 < 20 THEN id % 5
                    WHEN id % 250 = 2 THEN -1 ELSE id END"""
    df = spark.range(150_000, numPartitions=5).selectExpr(f"{key_expr} AS key")
    exact_counts = Counter(row[0] for row in df.collect())
    with settings(spark, MULTI_PARTITION_CONF):
        estimated_counts = {
            row.value: row.estimated_rows
            for row in find_frequent_values(df, ["key"], 0.0075).collect()
        }
    assert set(estimated_counts) == {
        key for key, count in exact_counts.items() if key is not None and count >= 1500
    }
    assert all(
        abs(count - exact_counts[key]) <= 750 for key, count in estimated_counts.items()
    )
