"""Latency histograms, stored per row as an array of (latency, ios) structs sorted by latency."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, call_function, lit, sort_array, when


def sorted_bins(entries: Column) -> Column:
    """Build a sorted histogram from the (key, value) entries of `bins` objects."""
    return sort_array(entries.try_cast("array<struct<latency: bigint, ios: bigint>>"))


def total_ios(histogram: Column) -> Column:
    """Sum the I/O counts across a histogram's bins."""
    return aggregate(histogram.ios, lit(0).cast("bigint"), lambda acc, ios: acc + ios)


def quantile_rank(total: Column, quantile: str) -> Column:
    """Return the 1-based rank ceil(`quantile` * `total`), using overflow-safe integer arithmetic."""
    numerator, denominator = Fraction(quantile).as_integer_ratio()

    def div_by_denominator(dividend: Column) -> Column:
        return call_function("div", dividend, lit(denominator))

    return div_by_denominator(total) * numerator + div_by_denominator(
        total % denominator * numerator + (denominator - 1)
    )


def histogram_quantile(histogram: Column, total: Column, quantile: str) -> Column:
    """Return the lowest latency whose cumulative count reaches `quantile` * `total`. `total` must be positive."""

    # While positive, the accumulator is the count remaining to the target rank; afterwards it is the negated result.
    def merge_bin(acc: Column, entry: Column) -> Column:
        return (
            when(acc <= 0, acc)
            .when(acc > entry.ios, acc - entry.ios)
            .otherwise(-entry.latency)
        )

    return -aggregate(histogram, quantile_rank(total, quantile), merge_bin)
