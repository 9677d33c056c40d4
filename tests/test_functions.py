"""Tests for column functions on small handwritten inputs. The malformed text is synthetic."""

import itertools
import json
from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    lit,
    map_entries,
    parse_json,
    sequence,
    transform,
)

from benchlake.functions import (
    dates,
    grids,
    histograms,
    json_text,
    numbers,
    settings,
    text,
)
from benchlake.operators.frames import create_literal_df


def evaluate(spark, data_type, cases, column_fn):
    df = create_literal_df(spark, enumerate(cases), f"position int, value {data_type}")
    return [
        row[0]
        for row in df.orderBy("position").select(column_fn(col("value"))).collect()
    ]


def assert_evaluates_to(spark, data_type, expected, column_fn):
    assert (
        dict(
            zip(expected, evaluate(spark, data_type, expected, column_fn), strict=True)
        )
        == expected
    )


def test_parse_integer_rejects_malformed_and_out_of_range_values(spark):
    invalid = ["", " 1", "1\n", "1.0", "1e3", "1L", "2147483648", "٣", None]
    assert_evaluates_to(
        spark,
        "string",
        {"0": 0, "-2147483648": -(2**31), "+7": 7, **dict.fromkeys(invalid)},
        text.parse_integer,
    )


def test_int_or_zero_truncates_toward_zero(spark):
    expected = {
        "22.9": 22,
        "-0.5": 0,
        "-7.9": -7,
        "1e2": 100,
        "unknown": 0,
        "NaN": 0,
        "5d": 0,
        "1e30": 0,
        None: 0,
    }
    assert_evaluates_to(spark, "string", expected, text.int_or_zero)


def test_threshold_factors_are_compared_as_exact_fractions(spark):
    assert_evaluates_to(
        spark,
        "double",
        {114.0: False, 115.0: False, 116.0: True},
        lambda v: numbers.exceeds(v, 1.15, lit(100)),
    )
    assert_evaluates_to(
        spark,
        "double",
        {54.0: True, 55.0: False, None: None},
        lambda v: numbers.falls_below(v, 1.1, lit(50)),
    )


def test_csv_parsing_distinguishes_null_empty_and_quoted_fields(spark):
    expected = {
        'a||""|"x|y"|"say ""hi"""| b ': ["a", None, "", "x|y", 'say "hi"', " b "],
        "": [None],
        "NULL|": ["NULL", None],
        '"' + 'x""|' * 20_000 + '"': ['x"|' * 20_000],
    }
    assert_evaluates_to(
        spark,
        "string",
        expected,
        lambda value: transform(text.split_outside_quotes(value, "|"), text.csv_value),
    )


def test_is_object_accepts_only_a_single_valid_json_object(spark):
    valid = ["{}", ' {"a": 1, "a": {"b": [1]}}\n', '{"any": [null]}']
    invalid = ["", "null", "[]", "[{}]", "7", "{} x", "{}}", "{},{}", "{}]", None]
    invalid += ["{'a': 1}", '{"a": NaN}', '{"a": 1,}', '{"a": "\n"}']
    assert_evaluates_to(
        spark,
        "string",
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
        json_text.is_object,
    )


def test_json_number_accepts_only_unquoted_numbers(spark):
    expected = {
        "1": 1.0,
        "0.75": 0.75,
        "2e1": 20.0,
        **dict.fromkeys(['"1"', "true", "null", "[1]"]),
    }
    assert_evaluates_to(
        spark,
        "string",
        expected,
        lambda value: json_text.json_number(parse_json(value)),
    )


def test_to_json_document_preserves_null_fields(spark):
    document = json_text.to_json_document(
        outer=json_text.build_struct(inner=col("value"))
    )
    [serialized] = evaluate(spark, "string", [None], lambda _: document)
    assert json.loads(serialized) == {"outer": {"inner": None}}


def test_from_epoch_seconds_returns_utc_regardless_of_session_time_zone(spark):
    expected = {
        0: datetime(1970, 1, 1),
        1_710_036_000: datetime(2024, 3, 10, 2),
        2**62: None,
        None: None,
    }
    assert_evaluates_to(spark, "bigint", expected, dates.from_epoch_seconds)


def test_money_ratio_is_equal_for_equivalent_fractions(spark):
    pairs = [
        (Decimal("0.30"), Decimal("0.10")),
        (Decimal("3.00"), Decimal("1.00")),
        (Decimal("1.00"), Decimal("0.00")),
    ]
    df = create_literal_df(spark, pairs, "a decimal(7,2), b decimal(7,2)")
    assert [
        row[0] for row in df.select(numbers.money_ratio(col("a"), col("b"))).collect()
    ] == [3.0, 3.0, None]


def test_quantile_ranks_are_exact_for_large_totals(spark):
    expected = {1: 1, 1000: 999, 1001: 1000, 9 * 10**18: 8991 * 10**15}
    assert_evaluates_to(
        spark,
        "bigint",
        expected,
        lambda total: histograms.quantile_rank(total, "0.999"),
    )


def test_histogram_quantile_sorts_bins_numerically(spark):
    def compute_median(bins_json):
        histogram = histograms.sorted_bins(
            map_entries(from_json(bins_json, "map<string, bigint>"))
        )
        return histograms.histogram_quantile(
            histogram, histograms.total_ios(histogram), "0.5"
        )

    assert_evaluates_to(
        spark,
        "string",
        {
            '{"100": 1, "9": 1}': 9,
            '{"100": 2, "9": 1, "1": 0}': 100,
            '{"0": 1, "5": 1}': 0,
        },
        compute_median,
    )


def test_grid_positions_enumerate_cartesian_product_and_round_trip(spark):
    axes = {"a": [5, 6], "b": [7], "c": [1, 2, 3]}
    axes_df = spark.range(1).select(
        *(lit(values).alias(name) for name, values in axes.items())
    )
    positions_df = axes_df.withColumn(
        "position", explode(sequence(lit(1), grids.grid_size(list(axes))))
    )
    point = grids.grid_point(list(axes), "position")
    rows = (
        positions_df.orderBy("position")
        .select(grids.grid_position(point), *point.values())
        .collect()
    )
    assert [row[0] for row in rows] == list(range(1, 7))
    assert [row[1:] for row in rows] == list(itertools.product(*axes.values()))
    assert (
        axes_df.select(grids.grid_position({"a": lit(5), "b": lit(8)})).first()[0]
        is None
    )


def test_setting_layers_preserve_zero_and_clear_options_of_other_schedulers(spark):
    resolved = settings.resolve_setting_layers(
        {
            "io_scheduler": lit("bfq"),
            "bfq_low_latency": lit(0),
            "queue_depth": lit(None).cast("int"),
        },
        {
            "queue_depth": lit(8),
            "bfq_low_latency": lit(1),
            "mqdeadline_fifo_batch": lit(4),
        },
    )
    assert tuple(spark.range(1).select(*resolved.values()).first()) == (
        128,
        512,
        128,
        8,
        "bfq",
        0,
        1,
        None,
        None,
        0,
    )
